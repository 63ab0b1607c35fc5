"""Keyed tables whose readers see whole merges only.

Rows lie in hash buckets of their key. A merge writes the buckets it touches anew, in a folder
of its own, and then one small manifest that says where each bucket's current rows are. The
newest manifest is the table, so a merge takes effect in one step, and a merge that fails
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.merge import replace_groups
from caudal.sinks.partitions import read_if_present

BUCKET_ROWS = 500_000
PLACE = ["VERSION", "BUCKET"]


def _manifest(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """Number and rows (VERSION, BUCKET, BUCKETS, ROWS) of the newest manifest."""
    written = read_if_present(spark, f"{folder}/manifests")
    if written is None:
        return 0, None
    number = written.agg(F.max("MANIFEST")).first()[0]
    return number, spark.read.parquet(f"{folder}/manifests/MANIFEST={number}")


def _rows(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/data").withColumn("VERSION", F.col("VERSION").cast("string"))
    return stored.join(F.broadcast(manifest.select(*PLACE)), PLACE, "left_semi").drop("VERSION")


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The table's rows as the last complete merge left them."""
    return _rows(spark, folder, _manifest(spark, folder)[1]).drop("BUCKET")


def merge_snapshot(batch: DataFrame, folder: str, key: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Replace all stored rows of the keys in ``batch`` by the batch's rows. Only the buckets
    of those keys are read and written. The number of buckets follows the table's size: once
    they hold four times ``bucket_rows`` on average, the merge deals all rows into new ones.
    Of two merges that run at once, the one that ends later fails and can be repeated."""
    spark, version = batch.sparkSession, f"v{uuid.uuid4().hex}"
    number, manifest = _manifest(spark, folder)
    stored, buckets = (manifest.agg(F.sum("ROWS"), F.max("BUCKETS")).first() if manifest else None) or (0, 0)
    batch.write.parquet(f"{folder}/staging/{version}")  # computed once, and the same for every step below
    batch = spark.read.schema(batch.schema).parquet(f"{folder}/staging/{version}")
    added = batch.count()
    if not added:
        if manifest is None:  # an empty table still has its columns
            batch.write.parquet(f"{folder}/data/VERSION={version}/BUCKET=0")
            empty = spark.createDataFrame([(version, 0, 1, 0)], "VERSION string, BUCKET int, BUCKETS long, ROWS long")
            empty.coalesce(1).write.parquet(f"{folder}/manifests/MANIFEST=1")
        return
    wanted = ((stored or 0) + added) // bucket_rows + 1
    anew = not buckets or wanted > 4 * buckets
    buckets = wanted if anew else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    merged = batch.withColumn("BUCKET", bucket)
    if manifest is not None:
        old = _rows(spark, folder, manifest).withColumn("BUCKET", bucket) if anew else _rows(spark, folder, manifest).join(
            merged.select("BUCKET").distinct(), "BUCKET", "left_semi")
        merged = replace_groups(old.select(*merged.columns), merged, [key])
    merged.write.partitionBy("BUCKET").parquet(f"{folder}/data/VERSION={version}")
    current = spark.read.parquet(f"{folder}/data/VERSION={version}").groupBy("BUCKET").agg(F.count(F.lit(1)).alias("ROWS"))
    current = current.select(F.lit(version).alias("VERSION"), "BUCKET", F.lit(buckets).cast("long").alias("BUCKETS"), "ROWS")
    if manifest is not None and not anew:
        current = current.unionByName(manifest.join(current.select("BUCKET"), "BUCKET", "left_anti"))
    current.coalesce(1).write.parquet(f"{folder}/manifests/MANIFEST={number + 1}")
