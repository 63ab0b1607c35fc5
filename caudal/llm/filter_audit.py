"""What each filter of a chain removes, in every order the filters can be applied in.

A row that fails a set of filters is removed by whichever of them comes first. All orders
that begin alike stand next to each other in lexicographic order, so the orders in which a
given filter removes the row at a given step are a few intervals of ranks. Rows are first
counted by the set of filters they fail; each count is then added where its intervals begin
and taken off where they end, and running sums over the ranks give the totals of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.llm.frames import WORD, col

WHITE_SPACE = WORD.replace("[^", "[")


def lehmer_rank(head: Sequence[int], n: int) -> int:
    """Rank of the first permutation of ``range(n)`` that begins with ``head``."""
    left, rank = list(range(n)), 0
    for item in head:
        rank += left.index(item) * factorial(len(left) - 1)
        left.remove(item)
    return rank


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: rows failing the filters of ``mask`` are removed at
    ``step`` in the orders ranked from ``first`` up to, but not including, ``end``."""
    found = []
    for step in range(1, n + 1):
        for head in permutations(range(n), step):
            first = lehmer_rank(head, n)
            passed = sum(1 << f for f in head[:-1])
            found += [
                (mask, step, first, first + factorial(n - step))
                for mask in range(1 << n) if mask >> head[-1] & 1 and not mask & passed
            ]
    return found


def audit_filters(df: DataFrame, fails: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Effects of the filters whose failures the boolean columns ``fails`` hold.

    One row for each value of ``part``, order of the filters and step: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing its filter only), ``shapley`` (what its filter removes, summed
    over all orders), and for each boolean column of ``marks`` the marked rows removed, as
    ``<mark>_lost``. NULL failures and marks count as false; NULL is a part of its own. An
    empty table gives no rows. The output has ``n! * n`` rows a part for ``n`` filters, so it
    suits up to six filters or so.
    """
    spark, n = df.sparkSession, len(fails)
    bits = [F.when(col(f), 1 << i).otherwise(0) for i, f in enumerate(fails)]
    measures = ["removed", *[f"{m}_lost" for m in marks]]
    counts = df.groupBy(col(part).alias("part"), sum(bits, F.lit(0)).alias("mask")).agg(
        F.count(F.lit(1)).alias("removed"), *[F.count_if(col(m)).alias(f"{m}_lost") for m in marks]
    )

    def failing(test) -> F.Column:
        return F.array(*[F.sum(F.when(test(1 << i), F.col("removed")).otherwise(0)) for i in range(n)])

    parts = counts.groupBy("part").agg(
        F.sum("removed").alias("rows"),
        failing(lambda bit: F.col("mask").bitwiseAND(bit) != 0).alias("failing"),
        failing(lambda bit: F.col("mask") == bit).alias("only"),
    )
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(F.array(
        F.struct(F.col("first").alias("rank"), *measures),
        F.struct(F.col("end").alias("rank"), *[(-F.col(m)).alias(m) for m in measures]),
    )))
    nothing = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"),
        *[F.lit(0).cast("long").alias(m) for m in measures],
    )
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    cells = (
        changes.where(F.col("rank") < factorial(n)).union(nothing)
        .groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])
        .withColumns({m: F.sum(m).over(by_rank) for m in measures})
    )
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(range(n))])
    names = F.array(*map(F.lit, fails))
    cells = cells.withColumn("order", F.element_at(orders, F.col("rank") + 1))
    cells = cells.withColumn("filter", F.element_at("order", F.col("step")))
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    by_filter = Window.partitionBy("part", "filter")
    cells = cells.withColumns({"gone": F.sum("removed").over(by_step), "shapley": F.sum("removed").over(by_filter)})
    parts, at = parts.withColumnRenamed("part", "of"), F.col("filter") + 1
    return cells.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        F.col("part").alias(part),
        F.array_join(F.transform("order", lambda f: F.element_at(names, f + 1)), "").alias("filter_order"), "step",
        (F.col("rows") - F.col("gone")).alias("kept"), "removed",
        (F.element_at("failing", at) - F.col("removed")).alias("redundant"),
        F.element_at("only", at).alias("unique_fails"), *measures[1:], "shapley",
    )


def text_failures(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = (),
    min_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5, signs: str = "[#$%&*|]",
) -> DataFrame:
    """``doc_id``, the columns ``keep`` and five booleans, each true if the text fails:

    * ``A``: it has fewer than ``min_words`` words,
    * ``B``: fewer than ``distinct_percent`` of its words are distinct,
    * ``C``: more than ``capital_percent`` of its characters are capitals A to Z,
    * ``D``: it holds a character of the pattern ``signs``,
    * ``E``: it equals the text of a row with a smaller id.

    NULL texts count as empty. Rows without an id never fail ``E`` and make no other row fail it.
    The texts are read once; ids, booleans and digests are written to the shared checkpoint folder.
    """
    text_ = F.coalesce(col(text), F.lit(""))
    measured = docs.select(
        col(doc_id).alias(doc_id), *[col(c) for c in keep], text_.alias("_text"),
        F.array_remove(F.split(text_, WHITE_SPACE), "").alias("_words"),
    )
    capitals = F.length(F.regexp_replace("_text", "[^A-Z]+", ""))
    measured = measured.select(
        col(doc_id), *[col(c) for c in keep],
        (F.size("_words") < min_words).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < distinct_percent * F.size("_words")).alias("B"),
        (100 * capitals > capital_percent * F.length("_text")).alias("C"),
        F.col("_text").rlike(signs).alias("D"),
        F.sha2("_text", 256).alias("_digest"),
    ).checkpoint()
    firsts = measured.groupBy("_digest").agg(F.min(col(doc_id)).alias("_first"))
    repeated = F.coalesce(F.col("_first") < col(doc_id), F.lit(False))
    return measured.join(firsts, "_digest").withColumn("E", repeated).drop("_digest", "_first")
