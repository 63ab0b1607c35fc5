"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters the records over buckets by a seeded hash of their id, with so many
buckets that one fits a task's memory. The second permutes each bucket (Fisher-Yates) and
lays the buckets end to end. The shards are equal cuts of that random order, so their row
counts differ by at most one. No Python runs on the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.frames import col, one, small, without

BUCKET_BYTES = 8 << 20
TASK_BUCKETS = 8


def shard(
    docs: DataFrame,
    shards: int,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (0 to ``shards`` - 1) and its ``slot`` there,
    counted from 0 without gaps.

    The result depends on the rows, ``seed``, ``bucket_bytes`` and the number of shuffle
    partitions. Rows with a NULL id are scattered by their text. Rows that repeat both stay
    in one bucket, and each keeps a slot of its own. NULL and empty texts are rows like any
    other. An empty table gives no rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = without(docs, ["shard", "slot"])
    size = F.coalesce(F.octet_length(col(text)), F.lit(0)).cast("long") + 64
    total = one(docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("size")))
    buckets = total["size"] // bucket_bytes + 1
    key = F.coalesce(col(id).cast("string"), col(text))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    # A task holds a few buckets at a time, so the partitions grow with the data.
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets // TASK_BUCKETS + 1)
    record = F.struct(*[col(c) for c in docs.columns])
    permuted = (
        docs.select(bucket.alias("bucket"), F.xxhash64(key, col(text)).alias("tie"), record.alias("record"))
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket", "tie")
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    position = F.col("start") + F.col("place")
    least, longer = divmod(total["n"], shards)
    edge = longer * (least + 1)
    rest = position - edge
    in_longer = position < edge
    return permuted.join(small(starts, buckets), "bucket").select(
        "record.*",
        F.when(in_longer, F.floor(position / (least + 1)))
        .otherwise(longer + F.floor(rest / max(least, 1))).cast("int").alias("shard"),
        F.when(in_longer, position % (least + 1)).otherwise(rest % max(least, 1)).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, format: str = "parquet") -> None:
    """Write each shard as a folder ``shard=N`` of files below ``path``, which must not exist."""
    sharded.write.partitionBy("shard").format(format).save(path)
