"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "exec_units", "investment_projects", "execution_history", "transmission_log",
    "resource_samples", "file_manifest", "file_drops", "sheet_grids", "daily_spending",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a normalised row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            floats.append(v)
            exact.append("<float>")
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Multiset equality; floats compare with a relative tolerance of 1e-9."""
    if len(left) != len(right):
        return False
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in enumerate((left, right)):
        for r in rows:
            exact, floats = _split(tuple(_norm(v) for v in r))
            groups.setdefault(exact, [[], []])[side].append(floats)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a, key=lambda t: [(math.isnan(v), v) for v in t]),
                        sorted(b, key=lambda t: [(math.isnan(v), v) for v in t])):
            if not _close(x, y):
                return False
    return True


def compare(spark_df, source_dir: str, sql: str) -> str | None:
    """None when the Spark rows equal the SQL rows as a multiset; otherwise a short
    description of the difference."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(source_dir, sql)
    if [n.upper() for n in s_names] != [n.upper() for n in d_names]:
        return f"columns differ: {s_names} vs {d_names}"
    if same_rows(s_rows, d_rows):
        return None
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
        f"only in spark {only_a}; only in sql {only_b}"
    )
