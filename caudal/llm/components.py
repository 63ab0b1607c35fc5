"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links``.

    Every round points the neighbours of a node to the smallest of them, first those above
    the node, then those below, until nothing changes; the rounds grow with the logarithm of
    a component's width. Each round is written to the shared checkpoint folder. Links with a
    NULL end are left out; a link of a node to itself makes a component of one.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("high", "low").distinct()
    nodes = links.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    links, before = links.where("high != low").checkpoint(), None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        above = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        above = above.where("high != low").distinct()
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = below.where("high != low").distinct().checkpoint()
    ends = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return nodes.join(ends, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
