"""From raw documents to training shards.

Every stage takes what the one before it kept, and its result is written as Parquet before the
next one starts, so a lost executor costs one stage's unfinished tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import decontamination, mixing, ngram_join, queries, sharding


USED = ("doc_id", "text", "source")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with every column that no stage uses under a name of its own, so that columns
    which a stage adds or needs never meet the caller's, whatever these are called."""
    return docs.toDF(*[name if name in USED else f"_own_{i}" for i, name in enumerate(docs.columns)])


def restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made of ``apart(docs)``."""
    return kept.select(*apart(docs).columns).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier passes. NULL and empty texts are judged by the
    labels' overall share of good documents; repeated rows are judged alike."""
    labelled = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = queries.score_quality(apart(docs), labelled)
    return restored(scored.where(F.col("score") >= queries.QUALITY_THRESHOLD), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group linked by a similarity of 0.8 on five words: one with the smallest
    id, or any if the group has no ids. Texts without words have no group; of those, rows that
    repeat both id and text are one document."""
    rows = apart(docs)
    joined = ngram_join.join_similar(rows, n=5, percent=80, group="similar")
    alone = F.when(F.col("similar").isNull(), F.struct("doc_id", F.xxhash64("text"), F.octet_length("text")))
    others = F.to_json(F.struct(*[c for c in rows.columns if c != "text"], F.lit(0)))
    kept = (
        joined.where(F.col("component_id").eqNullSafe(F.col("doc_id")))
        .groupBy("similar", alone.alias("alone"))
        .agg(F.min_by(F.struct(*rows.columns), F.struct(F.xxhash64("text"), F.xxhash64(others))).alias("kept"))
    )
    return restored(kept.select("kept.*"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; NULL and empty texts have none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return restored(decontamination.drop_contaminated(apart(docs), benchmark), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of the sources takes it. Documents
    without words are taken as if they had one."""
    return restored(mixing.repeat_rows(mixing.mix_sources(apart(docs))), docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents in random order, with their ``shard`` and ``slot``; columns of the
    documents with these names are replaced."""
    return sharding.shard(docs, queries.SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``. The stages' tables stay in
    a new folder below the session's checkpoint folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
