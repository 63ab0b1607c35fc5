"""Queries over listings of a remote file server (one row per entry seen by a listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.operators.latest import rows_at_latest


def under(path_col: str, root: str) -> F.Column:
    """Paths strictly below ``root`` (case-sensitive; a sibling like ``rootOld`` is not)."""
    return F.col(path_col).startswith(root.rstrip("/") + "/")


def relative_to(path_col: str, root: str) -> F.Column:
    prefix = root.rstrip("/") + "/"
    return F.substring(F.col(path_col), len(prefix) + 1, 1 << 30)


def files_as_last_seen(manifest: DataFrame, root: str) -> DataFrame:
    """Regular files below ``root`` at any depth, each from its latest listing."""
    below = manifest.where(under("path", root))
    latest = rows_at_latest(below, ["path"], "listed_at").dropDuplicates(["path", "listed_at"])
    return latest.where(~F.col("is_dir")).select(
        F.col("path").alias("PATH"),
        relative_to("path", root).alias("RELATIVE_PATH"),
        F.col("name").alias("NAME"),
        F.col("length").alias("LENGTH"),
        F.col("modified_at").alias("MODIFIED_AT"),
    )


def listing_changes(manifest: DataFrame) -> DataFrame:
    """Paths added, removed or modified (time or length) in each listing against the
    listing before it. Each listing's rows are shifted to the next listing and compared
    with a full outer join on (listing, path)."""
    entries = manifest.select("listed_at", "path", "modified_at", "length").distinct()
    # One row per listing; the ordered window runs over listing times only.
    listings = entries.select("listed_at").distinct()
    order = Window.orderBy("listed_at")
    steps = listings.select(
        "listed_at",
        F.lag("listed_at").over(order).alias("previous"),
        F.lead("listed_at").over(order).alias("next"),
    )
    current = entries.join(
        steps.where(F.col("previous").isNotNull()).select("listed_at"), "listed_at"
    ).select(F.col("listed_at").alias("L"), "path", "modified_at", "length")
    before = entries.join(steps.where(F.col("next").isNotNull()), "listed_at").select(
        F.col("next").alias("L"),
        "path",
        F.col("modified_at").alias("prev_modified"),
        F.col("length").alias("prev_length"),
    )
    j = current.join(before, ["L", "path"], "full_outer")
    change = (
        F.when(F.col("prev_modified").isNull() & F.col("prev_length").isNull(), "added")
        .when(F.col("modified_at").isNull() & F.col("length").isNull(), "removed")
        .when(
            ~F.col("modified_at").eqNullSafe(F.col("prev_modified"))
            | ~F.col("length").eqNullSafe(F.col("prev_length")),
            "modified",
        )
    )
    return j.select(
        F.col("L").alias("LISTED_AT"),
        F.col("path").alias("PATH"),
        change.alias("CHANGE"),
        F.coalesce("modified_at", "prev_modified").alias("MODIFIED_AT"),
    ).where(F.col("CHANGE").isNotNull())


def scan_tree(spark, root: str, glob: str | None = None):
    """Every regular file below ``root`` at any depth (a local folder or any Hadoop file
    system URI): path, path relative to ``root``, modification time and length. File
    contents are not read unless selected from ``read_tree``.

    Spark's file listing leaves out empty files and names starting with ``_`` or ``.``;
    where those matter, use a listing table and ``files_as_last_seen``.
    """
    return read_tree(spark, root, glob).drop("content")


def read_tree(spark, root: str, glob: str | None = None):
    """``scan_tree`` with a ``content`` column holding each file's bytes, read in parallel."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    prefix = F.regexp_replace(F.col("path"), r"^file:", "")
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:") :]
    rel = F.when(
        prefix.startswith(base + "/"), F.substring(prefix, len(base) + 2, 1 << 30)
    ).otherwise(F.col("path"))
    return df.select(
        "path",
        rel.alias("relative_path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )
