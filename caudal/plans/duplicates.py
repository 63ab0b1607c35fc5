"""Investment projects that may be registered twice."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql.window import Window

from caudal.storage import read_table

_WORD = re.compile(r"[^\W_]+")
_SLACK = 1e-9
BLOCK = 4096


def name_words(name: str) -> list[str]:
    """The distinct words of a name in code point order, without accents and in upper case."""
    bare = "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))
    return sorted(set(_WORD.findall(bare.upper())))


@F.pandas_udf(ArrayType(StringType()))
def _words(names: pd.Series) -> pd.Series:
    return names.map(name_words)


def _compare(short: pa.Table, long: pa.Table, least: float) -> pa.Table:
    """Similar pairs of a name of ``short`` and a name of ``long`` that is not smaller. All have
    one word in common; pairs that also share a rarer one are found there."""
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if short.num_rows and long.num_rows:
        met = short["word"][0].as_py()
        ids, sizes = long["id"].to_numpy(), long["size"].to_numpy()
        words = long["words"].combine_chunks()
        numbers, owners = words.flatten().to_numpy(), np.repeat(np.arange(len(ids)), words.value_lengths().to_numpy())
        order = np.argsort(numbers, kind="stable")
        known, starts = np.unique(numbers[order], return_index=True)
        using = dict(zip(known.tolist(), np.split(owners[order], starts[1:])))
        for id, size, its, weights in zip(*(short[c].to_pylist() for c in ("id", "size", "words", "weights"))):
            shared = [(using[n], w if n >= met else -np.inf) for n, w in zip(its, weights) if n in using]
            hits = np.concatenate([names for names, _ in shared])
            common = np.bincount(hits, np.repeat([w for _, w in shared], [len(names) for names, _ in shared]), len(ids))
            near = np.flatnonzero(common * (1 + least) >= (size + sizes) * least - _SLACK)
            near = near[(sizes[near] > size) | ((sizes[near] == size) & (ids[near] > id))]
            alike = common[near] / (size + sizes[near] - common[near])
            near, alike = near[alike >= least], alike[alike >= least]
            found.append((np.full(len(near), id), ids[near], alike))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["id_a", "id_b", "SIMILITUD"])


def similar_names(names: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of projects (COD_A < COD_B) with the greatest similarity of their names, from
    ``least`` (above 0) on. ``names`` has COD_UNICO and NOMBRE_INVERSION.

    Words weigh more the fewer projects use them: ln(projects / projects with the word). Two
    names are as similar as the weight of their common words is to that of all their words.

    Names of the same words are compared once. Two names can only be similar enough if they
    share one of their rarest words: the common words alone would weigh too little. So names
    meet on those words only, and no similar pair is missed. The smaller name of a pair shares
    more of its weight, so fewer of its words come into question. The names that meet on a
    word are compared in blocks, which spread a frequent word over many tasks.
    """
    texts = names.where("NOMBRE_INVERSION IS NOT NULL").select("COD_UNICO", "NOMBRE_INVERSION").distinct()
    owners = (
        texts.withColumn("words", _words("NOMBRE_INVERSION")).where(F.size("words") > 0)
        .select("COD_UNICO", F.array_join("words", " ").alias("name")).distinct().checkpoint()
    )
    used = owners.select("COD_UNICO", F.explode(F.split("name", " ")).alias("word")).distinct()
    total = owners.select("COD_UNICO").distinct().count()
    # Words are numbered from the rarest on.
    weights = (
        used.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "word")
        .select("word", F.monotonically_increasing_id().alias("number"), F.log(F.lit(float(total)) / F.col("n")).alias("weight"))
        .checkpoint()
    )
    known = owners.select("name").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    owned = owners.join(known, "name").select("COD_UNICO", "id").checkpoint()
    words = known.select("id", F.explode(F.split("name", " ")).alias("word")).join(weights.where("weight > 0"), "word")
    # Weight of a word and all more frequent ones of its name, which decides what is rare enough.
    rest = F.sum("weight").over(Window.partitionBy("id").orderBy(F.desc("number")))
    entry = F.struct("number", "weight", "rest")
    sets = words.withColumn("rest", rest).groupBy("id").agg(F.sum("weight").alias("size"), F.sort_array(F.collect_list(entry)).alias("e"))
    rare = sets.select(
        "id", "size", F.col("e.number").alias("words"), F.col("e.weight").alias("weights"),
        F.explode(F.filter("e", lambda x: x["rest"] >= F.col("size") * least - _SLACK)).alias("met"),
    ).select(
        F.col("met.number").alias("word"), "id", "size", "words", "weights",
        (F.col("met.rest") >= F.col("size") * (2 * least / (1 + least)) - _SLACK).alias("short"),
    ).checkpoint()

    blocks = rare.groupBy("word").agg(F.count_if("short").alias("s"), F.count(F.lit(1)).alias("n")).where("s > 0 AND n > 1").select(
        "word", F.ceil(F.col("s") / BLOCK).alias("shorts"), F.ceil(F.col("n") / BLOCK).alias("longs")
    )
    dealt = rare.join(blocks, "word")
    tasks = max(names.sparkSession.sparkContext.defaultParallelism * 4, -(-rare.count() // BLOCK))

    def side(block: str, blocks: str, other: str, others: str) -> DataFrame:
        return (dealt.where("short") if block == "a" else dealt).select(
            F.pmod("id", blocks).alias(block), F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other),
            *[F.col(c).alias(c) for c in ("word", "id", "size", "words", "weights")],
        ).repartition(tasks, "word", "a", "b")

    similar = side("a", "shorts", "b", "longs").groupBy("word", "a", "b").cogroup(
        side("b", "longs", "a", "shorts").groupBy("word", "a", "b")
    ).applyInArrow(lambda short, long: _compare(short, long, least), "id_a long, id_b long, SIMILITUD double")
    same = sets.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("SIMILITUD"))
    pairs = (
        similar.unionByName(same)
        .join(owned.toDF("one", "id_a"), "id_a").join(owned.toDF("other", "id_b"), "id_b")
        .where("one <> other")
    )
    return pairs.groupBy(F.least("one", "other").alias("COD_A"), F.greatest("one", "other").alias("COD_B")).agg(
        F.max("SIMILITUD").alias("SIMILITUD")
    )


def duplicate_project_candidates(spark: SparkSession, source_dir: str, least: float = 0.5) -> DataFrame:
    """Pairs of registered projects whose names say nearly the same."""
    return similar_names(read_table(spark, source_dir, "investment_projects"), least)


# Reference SQL (DuckDB dialect): compares all names with each other.
DUPLICATE_PROJECT_CANDIDATES_SQL = """
WITH names AS (
  SELECT DISTINCT COD_UNICO, list_sort(list_distinct(
           regexp_extract_all(upper(strip_accents(NOMBRE_INVERSION)), '[\\p{L}\\p{Nd}]+'))) AS words
  FROM investment_projects WHERE NOMBRE_INVERSION IS NOT NULL),
w AS (SELECT COD_UNICO, words, unnest(words) AS word FROM names),
idf AS (SELECT word, ln((SELECT count(DISTINCT COD_UNICO) FROM w) / count(DISTINCT COD_UNICO)) AS weight FROM w GROUP BY word),
sized AS (SELECT COD_UNICO, words, sum(weight) AS size FROM w JOIN idf USING (word) GROUP BY ALL),
shared AS (SELECT a.COD_UNICO AS ca, b.COD_UNICO AS cb, a.words AS wa, b.words AS wb, sum(weight) AS common
           FROM w a JOIN w b ON a.word = b.word AND a.COD_UNICO < b.COD_UNICO JOIN idf ON idf.word = a.word GROUP BY ALL)
SELECT ca AS COD_A, cb AS COD_B, max(common / (x.size + y.size - common)) AS SIMILITUD
FROM shared JOIN sized x ON x.COD_UNICO = ca AND x.words = wa JOIN sized y ON y.COD_UNICO = cb AND y.words = wb
WHERE x.size + y.size - common > 0 GROUP BY ALL HAVING SIMILITUD >= 0.5
"""
