"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.llm.textscan import slices

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def col(name: str) -> Column:
    """A top-level column, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, added: Iterable[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add under the same names."""
    names = {a.lower() for a in added}
    return df.select(*[col(c) for c in df.columns if c.lower() not in names])


def settled(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the shared checkpoint folder, with its row count. Later uses read
    the written rows, also after an executor is lost."""
    kept = df.checkpoint()
    return kept, kept.count()


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast while its known count of rows, or of their array elements,
    is within bounds; beyond them Spark shuffles both sides."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` written to the shared checkpoint folder, and marked for broadcast if its rows
    take at most ``limit`` bytes as text; Spark shuffles a larger one."""
    kept = df.checkpoint()
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(kept) if size <= limit else kept


def scan_rows(
    df: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, which ``compute`` derives from a
    run of rows with a bounded amount of text at a time."""
    fields = T.StructType.fromDDL(added).fields
    kept = without(df, [f.name for f in fields])
    names = [*kept.columns, *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))


def scan_texts(
    df: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``scan_rows`` for columns that depend on the texts alone."""
    return scan_rows(df, text, added, lambda part: compute(part.column(text)))


def one(df: DataFrame) -> Row:
    """The single row of a global aggregate."""
    return df.first()
