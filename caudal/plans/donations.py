"""Donation records from exported sheet grids and donation workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.dates import spreadsheet_serial_to_date
from caudal.sinks.tables import replace_table
from caudal.sinks.workbooks import write_workbooks
from caudal.sources.sheets import DONATION_FIELDS, grid_records, rejected_sheets
from caudal.sources.workbooks import read_cells, read_workbook_grids
from caudal.storage import read_table, run_folder

DONATION_TYPES = {
    "PATH": "STRING",
    "ROW_INDEX": "BIGINT",
    "FECHA": "DATE",
    "ENTIDAD": "BIGINT",
    "DONANTE": "STRING",
    "DESCRIPCION": "STRING",
    "CANTIDAD": "BIGINT",
    "VALOR_SOLES": "DOUBLE",
}


def donation_records(grids: DataFrame) -> DataFrame:
    """Text records of the first sheet of each file, keyed by its header names."""
    return grid_records(grids, DONATION_FIELDS, sheet_index=0).select(
        F.col("path").alias("PATH"), F.col("row_index").alias("ROW_INDEX"), *DONATION_FIELDS
    )


def sheet_records(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Donation sheet records; files whose header repeats a name are listed in a
    ``rejected`` folder with the reason and give no records."""
    folder = folder or run_folder(spark, "sheet_records")
    grids = read_table(spark, source_dir, "sheet_grids")
    rejected_sheets(grids).write.parquet(f"{folder}/rejected")
    return donation_records(grids)


def _clean(c: str) -> F.Column:
    t = F.btrim(F.col(c), F.lit(" "))
    return F.when(t != "", t)


def _integer(c: F.Column) -> F.Column:
    """A whole number from text: an integer literal, or a decimal with no fraction."""
    d = c.try_cast("double")
    return F.coalesce(c.try_cast("bigint"), F.when(d == F.floor(d), d.cast("bigint")))


def typed_donations(records: DataFrame, *also: F.Column) -> DataFrame:
    """Donation records trimmed (empty as NULL) and typed: FECHA from dd/MM/yyyy text or a
    spreadsheet day serial, ENTIDAD and CANTIDAD whole numbers, VALOR_SOLES a number. The
    columns ``also`` are added as they are."""
    fecha = _clean("FECHA")
    date = F.when(
        fecha.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(fecha, "dd/MM/yyyy")
    ).when(fecha.rlike(r"^\d+$"), spreadsheet_serial_to_date(fecha.try_cast("int")))
    return records.select(
        "PATH",
        "ROW_INDEX",
        date.alias("FECHA"),
        _integer(_clean("ENTIDAD")).alias("ENTIDAD"),
        _clean("DONANTE").alias("DONANTE"),
        _clean("DESCRIPCION").alias("DESCRIPCION"),
        _integer(_clean("CANTIDAD")).alias("CANTIDAD"),
        _clean("VALOR_SOLES").try_cast("double").alias("VALOR_SOLES"),
        *also,
    )


def donation_sheet_load(
    spark: SparkSession, source_dir: str, table: str = "donaciones", folder: str | None = None
) -> DataFrame:
    """Replace the donation table with the typed records; rejected files are written to a
    ``rejected`` folder with their reason."""
    folder = folder or run_folder(spark, "donation_sheet_load")
    grids = read_table(spark, source_dir, "sheet_grids")
    rejected_sheets(grids).write.parquet(f"{folder}/rejected")
    replace_table(typed_donations(donation_records(grids)), table, f"{folder}/table", DONATION_TYPES)
    return spark.table(table)


def donation_workbook_flag(
    spark: SparkSession, source_dir: str, folder: str | None = None, large_value: float = 10_000.0
) -> DataFrame:
    """Read the donation sheets, add a per-row review flag and write each file back as a new
    workbook (sheet ``donaciones``) with the flag column.

    FLAG is 'REVISAR' when the row lacks a date, unit, quantity or value, or its value is
    at least ``large_value`` soles; otherwise 'OK'. OBSERVADO holds what the sheet says where
    it isn't a valid date or number, so that the reviewer sees it. Returns the flagged rows as
    written, read back from the new workbooks.
    """
    folder = folder or run_folder(spark, "donation_workbook_flag")
    checked = ("FECHA", "ENTIDAD", "CANTIDAD", "VALOR_SOLES")
    records = donation_records(read_table(spark, source_dir, "sheet_grids"))
    typed = typed_donations(records, F.struct(*[_clean(c).alias(c) for c in checked]).alias("TEXTO"))
    unread = [F.when(F.col(c).isNull(), F.concat(F.lit(f"{c}: "), F.col(f"TEXTO.{c}"))) for c in checked]
    typed = typed.withColumn("OBSERVADO", F.nullif(F.concat_ws("; ", *unread), F.lit(""))).drop("TEXTO")
    incomplete = (
        F.col("FECHA").isNull()
        | F.col("ENTIDAD").isNull()
        | F.col("CANTIDAD").isNull()
        | F.col("VALOR_SOLES").isNull()
    )
    flagged = typed.withColumn(
        "FLAG",
        F.when(incomplete | (F.col("VALOR_SOLES") >= large_value), "REVISAR").otherwise("OK"),
    ).withColumn("FILE", F.regexp_replace(F.regexp_extract("PATH", r"([^/]+)$", 1), r"(?i)\.xlsx$", ""))
    out = f"{folder}/workbooks"
    write_workbooks(
        flagged.select("FILE", *DONATION_FIELDS, "FLAG", "OBSERVADO"),
        out,
        key="FILE",
        file_name="{key}_revisado.xlsx",
        sheet_name="donaciones",
        columns=[*DONATION_FIELDS, "FLAG", "OBSERVADO"],
    )
    back = grid_records(read_workbook_grids(spark, out), [*DONATION_FIELDS, "FLAG", "OBSERVADO"])
    return back.select(
        F.regexp_extract("path", r"([^/]+)_revisado\.xlsx$", 1).alias("FILE"),
        F.col("row_index").alias("ROW_INDEX"),
        F.col("FECHA").try_cast("timestamp_ntz").cast("date").alias("FECHA"),
        F.col("ENTIDAD").try_cast("bigint").alias("ENTIDAD"),
        "DONANTE",
        "DESCRIPCION",
        F.col("CANTIDAD").try_cast("bigint").alias("CANTIDAD"),
        F.col("VALOR_SOLES").try_cast("double").alias("VALOR_SOLES"),
        "FLAG",
        "OBSERVADO",
    )


def _read_workbooks(spark: SparkSession, source_dir: str, folder: str, sheet: str | None = None) -> DataFrame:
    """Filled cells of the downloaded workbooks, decoded once and kept in ``folder/cells``.
    ``folder/unreadable`` lists the workbooks without cells to read, with the reason."""
    books = read_table(spark, source_dir, "donation_workbooks")
    read_cells(books, sheet=sheet).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    cells.where("ERROR IS NOT NULL").select("PATH", "ERROR").write.parquet(f"{folder}/unreadable")
    return cells.where("ERROR IS NULL").drop("ERROR")


def workbook_scan_foreign(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Every filled cell of every sheet of the downloaded workbooks, typed."""
    return _read_workbooks(spark, source_dir, folder or run_folder(spark, "workbook_scan_foreign"))


def donations_from_cells(cells: DataFrame) -> DataFrame:
    """Typed donations from the cells of donation sheets. The first row names the columns, in
    any order (the leftmost of a repeated name counts); each later row with a filled cell is
    a record. Values that don't fit their column are NULL."""
    header = cells.where("ROW_NO = 1 AND KIND = 'text'").groupBy("PATH", "SHEET_NAME", F.col("TEXT_VALUE").alias("NAME"))
    header = header.agg(F.min("COLUMN_NO").alias("COLUMN_NO"))
    named = cells.where("ROW_NO > 1").join(header, ["PATH", "SHEET_NAME", "COLUMN_NO"], "left")
    text, number, date = F.col("TEXT_VALUE"), F.col("NUMBER_VALUE"), F.col("DATE_VALUE")
    is_text = F.col("KIND") == "text"
    digits = F.btrim(text, F.lit(" "))
    written = F.when(digits.rlike("^[+-]?[0-9]+$"), digits.try_cast("bigint"))
    whole = F.when(is_text, written).when(number == F.floor(number), number.try_cast("bigint"))
    day = F.btrim(text, F.lit(" "))
    values = {
        "FECHA": F.when(is_text & day.rlike(r"^\d\d/\d\d/\d{4}$"), F.try_to_date(day, "dd/MM/yyyy")).otherwise(F.to_date(date)),
        "ENTIDAD": whole,
        "DONANTE": F.when(is_text, text),
        "DESCRIPCION": F.when(is_text, text),
        "CANTIDAD": whole,
        "VALOR_SOLES": number,
        "ENTREGADO": F.col("BOOLEAN_VALUE"),
        "REGISTRADO": date,
    }
    return named.groupBy("PATH", "ROW_NO").agg(*[F.max(F.when(F.col("NAME") == name, v)).alias(name) for name, v in values.items()])


def donation_sheet_by_name(
    spark: SparkSession, source_dir: str, table: str = "donaciones_libros", folder: str | None = None, sheet: str = "Donaciones"
) -> DataFrame:
    """Replace the donation table with the records of the sheet named ``sheet`` of every
    downloaded workbook; ``folder/unreadable`` lists workbooks that lack it or can't be read."""
    folder = folder or run_folder(spark, "donation_sheet_by_name")
    replace_table(donations_from_cells(_read_workbooks(spark, source_dir, folder, sheet)), table, f"{folder}/table")
    return spark.table(table)


# Reference SQL (DuckDB dialect) stating what ``sheet_records`` returns.
SHEET_RECORDS_SQL = """
WITH h AS (SELECT path, list_transform(cells, lambda x: upper(trim(x, ' '))) AS hdr FROM sheet_grids
           WHERE sheet_index = 0 AND row_index = 0),
ok AS (SELECT * FROM h WHERE len(list_distinct(list_filter(hdr, lambda x: x IS NOT NULL AND x <> '')))
                             = len(list_filter(hdr, lambda x: x IS NOT NULL AND x <> '')))
SELECT g.path AS PATH, g.row_index AS ROW_INDEX,
  CASE WHEN list_position(ok.hdr, 'FECHA') > 0 THEN g.cells[list_position(ok.hdr, 'FECHA')] END AS FECHA,
  CASE WHEN list_position(ok.hdr, 'ENTIDAD') > 0 THEN g.cells[list_position(ok.hdr, 'ENTIDAD')] END AS ENTIDAD,
  CASE WHEN list_position(ok.hdr, 'DONANTE') > 0 THEN g.cells[list_position(ok.hdr, 'DONANTE')] END AS DONANTE,
  CASE WHEN list_position(ok.hdr, 'DESCRIPCION') > 0 THEN g.cells[list_position(ok.hdr, 'DESCRIPCION')] END AS DESCRIPCION,
  CASE WHEN list_position(ok.hdr, 'CANTIDAD') > 0 THEN g.cells[list_position(ok.hdr, 'CANTIDAD')] END AS CANTIDAD,
  CASE WHEN list_position(ok.hdr, 'VALOR_SOLES') > 0 THEN g.cells[list_position(ok.hdr, 'VALOR_SOLES')] END AS VALOR_SOLES
FROM sheet_grids g JOIN ok USING (path)
WHERE g.sheet_index = 0 AND g.row_index >= 1
"""
