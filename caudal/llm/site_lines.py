"""Removal of lines that a site repeats on many of its pages.

A line's ratio is the number of a site's pages that hold it over the number of all its pages.
Everything runs as DataFrame expressions. A site can have only so many lines above a given
ratio, however many pages it has, so those lines travel to the pages as one short array for
each site and the texts are neither exploded nor regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import col, one, settled, small, without


def _lines(text: str) -> Column:
    return F.split(F.coalesce(col(text), F.lit("")), "\n")


def drop_site_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.005,
    min_pages: int = 3,
    short_line: int = 15,
    short_ratio: float = 0.05,
) -> DataFrame:
    """Every row of ``pages`` with ``clean_text``, ``n_lines`` and ``n_dropped``.

    A line goes from all pages of a site when more than ``max_ratio`` of them hold it and at
    least ``min_pages`` do; a line repeated within one page counts once. The default ratio
    also finds adverts and notices that rotate over a site's pages. Lines of fewer than
    ``short_line`` characters, such as greetings and figures, recur by chance: they go only
    above ``short_ratio``. Lines without a word stay, also those that end
    in a carriage return. Pages without a site form a site of their own. A NULL text has one
    empty line and keeps its NULL. Columns with the names of the added ones are replaced.
    """
    pages = without(pages, ["clean_text", "n_lines", "n_dropped"])
    words = lambda line: F.btrim(line, F.lit(" \t\n\v\f\r"))
    worded = F.filter(_lines(text), lambda line: words(line) != "")
    held = F.array_distinct(F.transform(worded, lambda line: F.struct(
        F.xxhash64(line).alias("line"), (F.length(words(line)) < short_line).alias("short"))))
    counts = (
        pages.select(col(site).alias("site"), F.inline(held))
        .groupBy("site", "line", "short").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
    )
    totals = pages.groupBy(col(site).alias("of_site")).agg(F.count(F.lit(1)).alias("pages"))
    repeated, _ = settled(
        counts.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("n") > F.when(F.col("short"), short_ratio).otherwise(max_ratio) * F.col("pages"))
        .groupBy("of_site").agg(F.collect_set("line").alias("repeated"))
    )
    n_repeated = one(repeated.agg(F.coalesce(F.sum(F.size("repeated")), F.lit(0)).alias("n")))["n"]
    kept = F.filter(
        _lines(text),
        lambda line: F.coalesce(~F.array_contains("repeated", F.xxhash64(line)), F.lit(True)),
    )
    joined = pages.join(small(repeated, n_repeated), col(site).eqNullSafe(F.col("of_site")), "left")
    return (
        joined.withColumn("kept_lines", kept)
        .select(
            *[pages[f"`{c}`"] for c in pages.columns],
            F.when(col(text).isNotNull(), F.array_join("kept_lines", "\n")).alias("clean_text"),
            F.size(_lines(text)).cast("long").alias("n_lines"),
            (F.size(_lines(text)) - F.size("kept_lines")).cast("long").alias("n_dropped"),
        )
    )
