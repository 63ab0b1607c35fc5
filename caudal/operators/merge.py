"""Merges expressed as set operations.

Parquet folders cannot be updated in place, so a merge computes the new content as
anti-joins and unions; the sinks then write it to a fresh location or partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caudal.operators.latest import null_safe_match


def replace_groups(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in ``batch``, plus every ``batch`` row.

    Merging the same batch twice gives the same result.
    """
    keys = batch.select(*key).distinct().alias("k")
    kept = target.alias("t").join(keys, null_safe_match("t", "k", key), "left_anti")
    return kept.select(*target.columns).unionByName(batch)


def new_distinct_rows(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct ``batch`` rows not already in ``store``, comparing every column, NULLs equal."""
    fresh = batch.distinct().alias("b")
    present = store.alias("s")
    return fresh.join(present, null_safe_match("b", "s", store.columns), "left_anti").select(
        *batch.columns
    )
