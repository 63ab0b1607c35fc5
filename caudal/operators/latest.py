"""Rows carrying the greatest value of an ordering column per key.

"Latest version per key" is written as a partial aggregate of the maximum followed by an
equi-join back to the rows, not as a window over the key, wherever a key can be hot: the aggregate combines map
side, and the equality on the ordering column becomes a join key, so a key holding a
large share of the rows is spread by its values; rows tied on one value are split by
adaptive skew-join handling instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A spending record: one goal's classifier and funding source in one month of a unit.
SPENDING_RECORD_KEY = (
    "ANO_EJE",
    "MES_EJE",
    "SEC_EJEC",
    "SEC_FUNC",
    "ID_CLASIFICADOR",
    "FUENTE_FINANC",
)


def null_safe_match(left_alias: str, right_alias: str, columns: Sequence[str]):
    """Join condition: every column equal between two aliased sides, NULLs equal."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left_alias}.`{c}`").eqNullSafe(F.col(f"{right_alias}.`{c}`")) for c in columns],
    )


def rows_at_latest(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    keep_all_when_null: bool = False,
    null_safe_key: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``order_col`` equals the greatest non-null ``order_col`` of their key.

    With ``keep_all_when_null`` a key whose values are all NULL keeps all its rows.
    ``null_safe_key`` lets NULL key values form their own key.
    """
    latest = df.groupBy(*key).agg(F.max(order_col).alias("__latest"))
    if null_safe_key:
        latest = latest.select(*[F.col(k).alias(f"__k_{k}") for k in key], "__latest")
        cond = reduce(
            lambda a, b: a & b, [df[k].eqNullSafe(latest[f"__k_{k}"]) for k in key]
        )
        joined = df.join(latest, cond).drop(*[f"__k_{k}" for k in key])
    else:
        joined = df.join(latest, list(key))
    keep = F.col(order_col) == F.col("__latest")
    if keep_all_when_null:
        keep = keep | F.col("__latest").isNull()
    return joined.where(keep).select(*[F.col(f"`{c}`") for c in df.columns])


def current_spending_records(spending: DataFrame) -> DataFrame:
    """Current spending rows: exact repeats collapsed, and for each record only the rows
    loaded last (greatest ``FECHA_CARGA``). Distinct rows tied on that load time all stay.

    A record has few rows, so a window over its key is safe here, and one shuffle by that key
    serves both the window and the final ``distinct``.
    """
    last = F.max("FECHA_CARGA").over(Window.partitionBy(*SPENDING_RECORD_KEY))
    latest = spending.withColumn("__latest", last).where(F.col("FECHA_CARGA") == F.col("__latest"))
    return latest.drop("__latest").distinct()
