"""Keyed tables that change in one step."""

import pytest
from pyspark.sql import functions as F

from caudal.sinks.snapshots import merge_snapshot, read_snapshot


def test_merges_replace_whole_keys_and_take_effect_at_once(spark, scratch):
    rows = lambda n, v: spark.range(n).select((F.col("id") % 50).alias("k"), F.lit(v).alias("v"))
    read = lambda: {(r.k, r.v): r.n for r in read_snapshot(spark, scratch).groupBy("k", "v").agg(F.count("*").alias("n")).collect()}
    merge_snapshot(rows(100, "a"), scratch, "k", bucket_rows=30)
    assert read() == {(k, "a"): 2 for k in range(50)}
    before = read_snapshot(spark, scratch)
    merge_snapshot(rows(3, "b"), scratch, "k", bucket_rows=30)
    after = {(k, "b" if k < 3 else "a"): 1 if k < 3 else 2 for k in range(50)}
    assert read() == after and before.where("v = 'b'").count() == 0
    broken = rows(9, "c").select("k", F.when(F.col("k") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception, match="stop"):
        merge_snapshot(broken, scratch, "k", bucket_rows=30)
    assert read() == after
    buckets = lambda: read_buckets(spark, scratch)
    assert buckets() == 4
    merge_snapshot(rows(1000, "d"), scratch, "k", bucket_rows=30)  # the table outgrows its buckets
    assert read() == {(k, "d"): 20 for k in range(50)} and buckets() > 16
    merge_snapshot(rows(0, "e"), scratch, "k", bucket_rows=30)
    assert read() == {(k, "d"): 20 for k in range(50)}


def test_an_empty_table_keeps_its_columns(spark, scratch):
    none = spark.createDataFrame([], "k long, v string")
    merge_snapshot(none, scratch, "k")
    assert read_snapshot(spark, scratch).columns == ["k", "v"] and read_snapshot(spark, scratch).count() == 0
    merge_snapshot(spark.createDataFrame([(None, "a"), (1, "b")], none.schema), scratch, "k")
    merge_snapshot(spark.createDataFrame([(None, "c")], none.schema), scratch, "k")
    assert {tuple(r) for r in read_snapshot(spark, scratch).collect()} == {(None, "c"), (1, "b")}


def read_buckets(spark, folder):
    manifests = spark.read.parquet(f"{folder}/manifests")
    return manifests.orderBy(F.desc("MANIFEST")).first().BUCKETS
