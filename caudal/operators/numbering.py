"""Consecutive row numbers within groups, without putting a group in one task.

Rows are spread over salt buckets by a hash of their whole content. Each (group, bucket)
block is numbered by ordering its rows by content, and offset by the sizes of the
group's blocks in lower buckets, a table with one row per block. Numbers depend only on
the rows, not on how the input is partitioned or ordered, so every evaluation (and any
retried task) assigns the same numbers; identical rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALT_BUCKETS = 1024


def number_within_groups(
    df: DataFrame, group: Sequence[str], out: str = "ROW_NO", buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group (order: salt bucket, then content)."""
    g = list(group)
    content = [F.col(f"`{c}`") for c in df.columns]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*content), F.lit(buckets)))
    blocks = salted.groupBy(*g, "__salt").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*g).orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(g)],
        F.col("__salt").alias("__s"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    local = Window.partitionBy(*g, "__salt").orderBy(*content)
    positioned = salted.withColumn("__pos", F.row_number().over(local))
    same_block = F.col("__salt") == F.col("__s")
    for i, c in enumerate(g):
        same_block = same_block & positioned[c].eqNullSafe(F.col(f"__g{i}"))
    return (
        positioned.join(offsets, same_block)
        .withColumn(out, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop("__salt", "__pos", "__offset", "__s", *[f"__g{i}" for i in range(len(g))])
    )
