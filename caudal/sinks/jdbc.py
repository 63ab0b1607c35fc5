"""Database loads over JDBC.

Writes run one connection per partition, so ``max_connections`` caps the parallelism a
database accepts (the frame is coalesced, not shuffled). JDBC commits per partition: a
retried task can repeat rows, so loads into databases are at-least-once unless the
target is emptied first (``truncate_reload``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def _limited(df: DataFrame, max_connections: int | None) -> DataFrame:
    if max_connections and df.rdd.getNumPartitions() > max_connections:
        return df.coalesce(max_connections)
    return df


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 100_000,
    column_types: Mapping[str, str] | None = None,
    max_connections: int | None = None,
) -> None:
    """Write ``df`` to ``table`` with a save mode; ``column_types`` (name -> SQL type) is used
    when the table is created, so text widths come from the data instead of the dialect's
    default."""
    writer = _limited(df, max_connections).write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"`{n}` {t}" for n, t in column_types.items())
        )
    writer.jdbc(url, table, properties=dict(properties or {}))


def replace_jdbc_table(df: DataFrame, url: str, table: str, column_types: Mapping[str, str],
                       properties: Mapping[str, str] | None = None, batch_size: int = 100_000,
                       max_connections: int | None = None) -> None:
    """Drop and recreate ``table`` with the given column types, then load ``df``."""
    jdbc_write(df, url, table, "overwrite", properties, batch_size, column_types, max_connections)


def truncate_reload(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 100_000,
    max_connections: int | None = None,
) -> None:
    """Empty ``table`` keeping its definition, then load ``df``; an empty ``df`` only empties."""
    (
        _limited(df, max_connections)
        .write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=dict(properties or {}))
    )
