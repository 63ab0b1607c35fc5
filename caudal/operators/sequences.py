"""Ordered-sequence steps per group (previous element, running counts) without putting a
whole group in one task.

A group's ordered values are cut into chunks (for example hours of a timestamp). Windows
run per (group, chunk); a summary with one row per chunk then carries the state across
chunk borders with a window over the group's chunks only, and is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def previous_in_order(
    df: DataFrame, group: Sequence[str], order_col: str, chunk: Column, out: str = "PREV"
) -> DataFrame:
    """Add ``out``: the previous row's ``order_col`` within the group (NULL for the first).

    ``df`` should hold one row per (group, order value).
    """
    g = list(group)
    c = df.withColumn("__chunk", chunk)
    local = Window.partitionBy(*g, "__chunk").orderBy(order_col)
    c = c.withColumn("__prev_local", F.lag(order_col).over(local))
    chunks = c.groupBy(*g, "__chunk").agg(F.max(order_col).alias("__last"))
    across = Window.partitionBy(*g).orderBy("__chunk")
    chunks = chunks.select(*g, "__chunk", F.lag("__last").over(across).alias("__prev_chunk"))
    return (
        c.join(chunks, [*g, "__chunk"])
        .withColumn(out, F.coalesce("__prev_local", "__prev_chunk"))
        .drop("__chunk", "__prev_local", "__prev_chunk")
    )


def running_count(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    flag: Column,
    chunk: Column,
    out: str = "RUNNING",
) -> DataFrame:
    """Add ``out``: how many rows of the group up to and including this one (in
    ``order_col`` order) satisfy ``flag``."""
    g = list(group)
    c = df.withColumn("__chunk", chunk).withColumn("__f", F.when(flag, 1).otherwise(0))
    local = (
        Window.partitionBy(*g, "__chunk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    c = c.withColumn("__local", F.sum("__f").over(local))
    chunks = c.groupBy(*g, "__chunk").agg(F.sum("__f").alias("__n"))
    across = (
        Window.partitionBy(*g).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.select(
        *g, "__chunk", F.coalesce(F.sum("__n").over(across), F.lit(0)).alias("__offset")
    )
    return (
        c.join(chunks, [*g, "__chunk"])
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__chunk", "__f", "__local", "__offset")
    )


def next_in_order(
    df: DataFrame, group: Sequence[str], order_col: str, chunk: Column, out: str = "NEXT"
) -> DataFrame:
    """Add ``out``: the next row's ``order_col`` within the group (NULL for the last).

    ``df`` should hold one row per (group, order value).
    """
    g = list(group)
    c = df.withColumn("__chunk", chunk)
    local = Window.partitionBy(*g, "__chunk").orderBy(order_col)
    c = c.withColumn("__next_local", F.lead(order_col).over(local))
    chunks = c.groupBy(*g, "__chunk").agg(F.min(order_col).alias("__first"))
    across = Window.partitionBy(*g).orderBy("__chunk")
    chunks = chunks.select(*g, "__chunk", F.lead("__first").over(across).alias("__next_chunk"))
    return (
        c.join(chunks, [*g, "__chunk"])
        .withColumn(out, F.coalesce("__next_local", "__next_chunk"))
        .drop("__chunk", "__next_local", "__next_chunk")
    )
