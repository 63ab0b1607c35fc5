"""Mixing of sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, hence each of its documents the same fractional
number of copies. The whole copies are certain; the fractions are rounded in pairs: one
document's fraction gives words to the other's until one of the two is 0 or 1, in a direction
drawn so that every expected value stays. A source's total therefore never moves. Groups of
documents are rounded in parallel and leave one open fraction each; those meet in further
rounds, a reduction tree, until one is left for a source, and that one is drawn alone.
Documents that are large for their source are rounded before the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.llm.frames import WORD, col, settled, small, without

GROUP_ROWS = 2048
_ADDED = ["size", "source_size", "target", "copies", "taken"]


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; no share exceeds ``max_repeats`` times its
    size, and what is cut off is shared again among the others."""
    out, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or free:
            out[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def _round_pairs(sizes: np.ndarray, open_part: np.ndarray, rng: np.random.Generator) -> None:
    """Settle all fractions in ``open_part`` but one, in place, keeping the sum of size times
    fraction."""
    draws, held = rng.random(len(sizes)), -1
    for i in np.flatnonzero((open_part > 0) & (open_part < 1)).tolist():
        if held < 0:
            held = i
            continue
        a, b = float(sizes[held]), float(sizes[i])
        p, q = float(open_part[held]), float(open_part[i])
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draws[i] * (up + down) < down:
            p, q = (1.0, q - up / b) if up == (1 - p) * a else (p + up / a, 0.0)
        else:
            p, q = (0.0, q + down / b) if down == p * a else (p - down / a, 1.0)
        open_part[held], open_part[i] = p, q = round(p, 9), round(q, 9)
        held = i if 0 < q < 1 else held if 0 < p < 1 else -1


def _is_open() -> Column:
    return (F.col("open_part") > 0) & (F.col("open_part") < 1)


def _drawn(seed: int) -> Column:
    """A fraction that is left alone, drawn as 0 or 1."""
    chance = F.pmod(F.xxhash64(F.lit(-seed), "tie"), F.lit(1 << 30)) / (1 << 30)
    return F.when(_is_open(), (chance < F.col("open_part")).cast("double")).otherwise(F.col("open_part"))


def _rounded(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their ``open_part`` settled group by group (``source_no``, ``part``)."""

    def settle(group: pa.Table) -> pa.Table:
        sizes = np.maximum(group["size"].to_numpy(), 1)
        order = np.lexsort((group["tie"].to_numpy(), -sizes))
        parts = group["open_part"].to_numpy()[order].copy()
        key = [seed, group["source_no"][0].as_py(), group["part"][0].as_py() + 1]
        _round_pairs(sizes[order], parts, np.random.default_rng(key))
        out = np.empty(len(parts))
        out[order] = parts
        return group.set_column(group.schema.get_field_index("open_part"), "open_part", pa.array(out))

    return rows.groupBy("source_no", "part").applyInArrow(settle, rows.schema)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 1,
) -> DataFrame:
    """Every row of ``docs`` with its ``size`` in words, its source's ``source_size`` and
    ``target``, the ``copies`` the mix takes of it and the words ``taken`` (copies times size).

    Sources in code-point order, NULL last, take ``weights`` in turn, repeating. The targets
    sum to the words of the corpus. The same rows and ``seed`` give the same mix. NULL and
    empty texts have size 0 and are rounded like one-word texts. Rows that repeat id, source and
    text are taken equally often. An empty table gives no rows. Only one row for each source reaches the driver. Columns with the names of the
    added ones are replaced, except ``source`` itself.
    """
    docs = without(docs, _ADDED)
    words = F.coalesce(F.regexp_count(col(text), F.lit(WORD)), F.lit(0)).cast("long")
    tie = F.xxhash64(F.lit(seed), col(id).cast("string"), F.crc32(col(text)))
    # Rounding needs sizes only. The texts wait for the copies and are shuffled once, to meet them.
    units, _ = settled(
        docs.select(col(source).alias("of_source"), tie.alias("tie"), words.alias("words"))
        .groupBy("of_source", "tie").agg(F.max("words").alias("words"), F.sum("words").alias("size"))
    )
    found = (
        units.groupBy("of_source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("of_source").asc_nulls_last()).collect()
    )
    goals = targets([r.source_size for r in found], [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [
            (r.of_source, r.source_size, goal, i, r.n, goal / r.source_size if r.source_size else 1.0)
            for i, (r, goal) in enumerate(zip(found, goals))
        ],
        T.StructType([
            T.StructField("mixed_source", docs.schema[source].dataType), *T.StructType.fromDDL(
                "source_size long, target double, source_no long, n long, rate double").fields,
        ]),
    )
    rows = (
        units.join(small(plan, len(found)), F.col("of_source").eqNullSafe(F.col("mixed_source"))).drop("of_source")
        .withColumn("large", F.col("size") * 4 * F.sqrt("n") > F.col("source_size"))
        .withColumn("part", F.when(F.col("large"), -1).otherwise(F.pmod("tie", F.ceil(F.col("n") / GROUP_ROWS))))
        .withColumn("open_part", F.col("rate") % 1)
    )
    light = rows.select("source_no", "part", "size", "tie", "open_part", "rate", "target", "large")

    # Large documents first: what they take too much or too little, the others make up for.
    first = _rounded(light.where("large"), seed).withColumn("open_part", _drawn(seed))
    spent = first.groupBy(F.col("source_no").alias("large_source")).agg(
        F.sum(F.col("size") * (F.floor("rate") + F.col("open_part"))).alias("large_taken"),
        F.sum("size").alias("large_size"),
    )
    spent, n_spent = settled(spent)
    spent = small(spent, n_spent)

    def adjusted(df: DataFrame) -> DataFrame:
        rest = F.greatest(F.col("source_size") - F.coalesce("large_size", F.lit(0)), F.lit(1))
        rate = (F.col("target") - F.coalesce("large_taken", F.lit(0))) / rest
        rate = F.when(F.col("large"), F.col("rate")).otherwise(F.greatest(F.lit(0), F.least(F.lit(max_repeats), rate)))
        return (
            df.join(spent, F.col("source_no") == F.col("large_source"), "left")
            .withColumn("rate", F.round(rate, 9)).withColumn("open_part", F.round(F.col("rate") % 1, 9))
        )

    rows = adjusted(rows)
    light = rows.where(~F.col("large")).select("source_no", "part", "size", "tie", "open_part")
    left, n_left = settled(_rounded(light, seed).where(_is_open()).withColumn("leaf", F.col("part")))
    most, level, closed = max([-(-r.n // GROUP_ROWS) for r in found], default=0), 0, []
    while level == 0 or most > 1:
        most, level = -(-most // GROUP_ROWS), level + 1
        left = _rounded(left.withColumn("part", F.floor(F.col("part") / GROUP_ROWS)), seed + level)
        closed.append(left.where(~_is_open()))
        left = left.where(_is_open())
    closed.append(left.withColumn("open_part", _drawn(seed)))
    ends = reduce(DataFrame.union, closed).select(
        F.col("source_no").alias("end_source"), F.col("leaf").alias("end_part"), F.col("open_part").alias("end")
    )
    full = _rounded(rows, seed).join(
        small(ends, n_left),
        (F.col("source_no") == F.col("end_source")) & (F.col("part") == F.col("end_part")), "left",
    ).withColumn("open_part", F.when(_is_open(), F.coalesce("end", _drawn(seed))).otherwise(F.col("open_part")))
    copies = full.select(
        "mixed_source", F.col("tie").alias("mixed_tie"), F.col("words").alias("size"), "source_size", "target",
        (F.floor("rate") + F.col("open_part")).cast("int").alias("copies"),
    )
    met = (tie == F.col("mixed_tie")) & col(source).eqNullSafe(F.col("mixed_source"))
    return docs.join(copies, met).select(
        *[col(c) for c in docs.columns], "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    again = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("again", again).drop("again")
