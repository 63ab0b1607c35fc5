"""Records from sheet grids: body rows keyed by their sheet's header names.

A grid has one row per sheet row: (path, sheet_index, row_index, cells). The header row
of each sheet is joined to its body rows (one header row per sheet), and each wanted
name picks the cell at that name's position in the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DONATION_FIELDS = ("FECHA", "ENTIDAD", "DONANTE", "DESCRIPCION", "CANTIDAD", "VALOR_SOLES")


def _header_names(cells: Column) -> Column:
    return F.transform(cells, lambda x: F.upper(F.btrim(x, F.lit(" "))))


def sheet_headers(grids: DataFrame, sheet_index: int | None = 0) -> DataFrame:
    """Header row of each (path, sheet_index): names trimmed and upper-cased, with a flag
    for a header that holds the same name twice."""
    g = grids if sheet_index is None else grids.where(F.col("sheet_index") == sheet_index)
    named = F.filter(F.col("header"), lambda x: x.isNotNull() & (x != ""))
    return (
        g.where(F.col("row_index") == 0)
        .select("path", "sheet_index", _header_names(F.col("cells")).alias("header"))
        .withColumn("repeated_name", F.size(F.array_distinct(named)) < F.size(named))
    )


def rejected_sheets(grids: DataFrame, sheet_index: int | None = 0) -> DataFrame:
    """Sheets whose header repeats a name, with the reason."""
    h = sheet_headers(grids, sheet_index).where("repeated_name")
    return h.select(
        "path",
        "sheet_index",
        F.concat(F.lit("repeated header name: "), F.array_join(F.col("header"), ", ")).alias(
            "reason"
        ),
    )


def grid_records(
    grids: DataFrame, names: Sequence[str], sheet_index: int | None = 0
) -> DataFrame:
    """One record per body row (row_index >= 1) of accepted sheets: path, sheet_index,
    row_index and one text column per name (NULL when the header lacks the name or the row
    is shorter). Values are kept exactly."""
    headers = sheet_headers(grids, sheet_index).where(~F.col("repeated_name")).drop(
        "repeated_name"
    )
    g = grids if sheet_index is None else grids.where(F.col("sheet_index") == sheet_index)
    body = g.where(F.col("row_index") >= 1).select("path", "sheet_index", "row_index", "cells")
    joined = body.join(headers, ["path", "sheet_index"])
    fields = []
    for name in names:
        pos = F.array_position(F.col("header"), F.lit(name.upper()))
        fields.append(
            F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name)
        )
    return joined.select("path", "sheet_index", "row_index", *fields)
