"""The corpus operators applied to the tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import (
    decontamination,
    filter_audit,
    language_model,
    line_quality,
    main_text,
    mixing,
    ngram_join,
    repeated_spans,
    sharding,
    site_lines,
    subword_classifier,
    table_clusters,
    toxicity,
)

SHARDS = 16
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _remainder(of: int) -> Column:
    """A fixed split of the documents by id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in 16 random shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard(_table(spark, source_dir, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, one row for each place."""
    return decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that repeat are cut out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_spans.cut_repeats(docs, 200).drop("text", "kept_bytes")


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from six sevenths of them."""
    held_out = _remainder(7) == 2
    return language_model.score_texts(_table(spark, source_dir, "documents"), ~held_out).withColumn("held_out", held_out)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from four fifths of the labels."""
    docs, labels = _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "labels")
    sample = subword_classifier.labelled_sample(docs, labels.where(_remainder(5) != 0), "toxic", toxicity.SAMPLE_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.train(*sample)).drop("text")
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes line-first cleaning."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_quality.clean_lines(docs).drop("text", "clean_text")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on windows of three words."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return ngram_join.join_similar(docs, 3, 90).drop("text")


def documents_without_site_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_lines(docs).drop("text")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the probability of good quality, learnt from four fifths of the labels."""
    sample = subword_classifier.labelled_sample(docs, labels.where(_remainder(5) != 0), "quality")
    return subword_classifier.score_documents(docs, subword_classifier.train(*sample))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a document is of good quality, and whether it passes."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, _table(spark, source_dir, "labels"))
    passes = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", passes)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the clusters' inertia."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return table_clusters.cluster_vectors(vectors).drop("embedding")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source in all 120 orders, and how many good
    and toxic documents each step costs."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    failures = filter_audit.text_failures(docs.withColumn("part", F.coalesce("source", F.lit(""))), keep=["part"])
    labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(failures.join(labels, "doc_id", "left"), list("ABCDE"), "part", ["good", "toxic"])


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)
