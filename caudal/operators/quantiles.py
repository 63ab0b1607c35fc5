"""Exact order statistics per group without gathering a group in one task.

``percentile_approx`` brackets the wanted rank in a narrow value range; exact counts
below the bracket and the distinct values inside it (about 0.1% of the group) then give
the exact element. Every step is a partial aggregate or a join against one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_quantile(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    q: float,
    rank: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, the ``rank``-th smallest non-null ``value`` (1-based), where ``rank`` is an
    expression over ``N`` (the group's count of non-null values) close to ``q * N``; for
    the lower median use ``q=0.5`` and ``rank=F.ceil(F.col("N") / 2)``.

    Returns the group columns, ``N`` and ``VALUE``.
    """
    g = list(group)
    v = df.where(F.col(value).isNotNull()).select(*g, F.col(value).alias("__v"))
    # percentile_approx places a value within N / accuracy ranks of its target, so the
    # ranks q +- 4 / accuracy enclose the wanted one.
    d = 4.0 / accuracy
    lo_q, hi_q = max(q - d, 0.0), min(q + d, 1.0)
    bounds = v.groupBy(*g).agg(
        F.count("*").alias("N"),
        F.percentile_approx("__v", [lo_q, hi_q], accuracy).alias("__b"),
    )
    bounds = bounds.select(
        *g,
        "N",
        rank.cast("long").alias("__rank"),
        (F.lit(None) if lo_q == 0.0 else F.element_at("__b", 1)).alias("__lo"),
        (F.lit(None) if hi_q == 1.0 else F.element_at("__b", 2)).alias("__hi"),
    )
    j = v.join(bounds, g)
    under = F.col("__lo").isNotNull() & (F.col("__v") < F.col("__lo"))
    over = F.col("__hi").isNotNull() & (F.col("__v") > F.col("__hi"))
    below = j.groupBy(*g).agg(F.count_if(under).alias("__below"))
    inside = (
        j.where(~under & ~over)
        .groupBy(*g, "N", "__rank", "__v")
        .agg(F.count("*").alias("__c"))
        .join(below, g)
    )
    w = Window.partitionBy(*g).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("__cum", F.col("__below") + F.sum("__c").over(w))
    return (
        inside.where(F.col("__cum") >= F.col("__rank"))
        .groupBy(*g, "N")
        .agg(F.min("__v").alias("VALUE"))
    )
