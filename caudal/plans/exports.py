"""Spending exports: one workbook per unit, reading workbooks back, and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.plans.spending import SPENDING_COLUMNS
from caudal.sinks.workbooks import MAX_SHEET_ROWS, write_workbooks
from caudal.sources.sheets import grid_records
from caudal.sources.workbooks import read_workbook_grids
from caudal.storage import read_table, run_folder

# Options that make Spark's CSV writer and reader agree on every value: doubled quotes,
# unquoted empty fields as NULL, no trimming, microsecond times.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as comma-separated UTF-8 text with a header, replacing ``folder``.
    An empty string is written as two double quotes, NULL as an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(folder)


def read_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read what ``write_csv`` wrote, with the given schema (a quoted empty field is an
    empty string, an unquoted one NULL).

    The CSV parser hands an unquoted empty field over as the NULL marker and a quoted one
    as the empty value; a NUL character as the marker keeps the two apart.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(folder)
    )


def csv_write(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the whole spending feed as CSV and return the rows read back."""
    folder = folder or run_folder(spark, "csv_write")
    s = read_table(spark, source_dir, "daily_spending")
    write_csv(s, f"{folder}/gasto_csv")
    return read_csv(spark, f"{folder}/gasto_csv", s.schema)


def export_unit_workbooks(
    spending: DataFrame, folder: str, year: int = 2024, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """One workbook per unit of ``year``'s rows (sheet ``gasto``), written in parallel;
    returns, lazily, SEC_EJEC, ROW_COUNT and SHEETS per workbook."""
    rows = spending.where(F.col("ANO_EJE") == year).select(*SPENDING_COLUMNS)
    written = write_workbooks(rows, folder, key="SEC_EJEC", sheet_name="gasto", max_rows=max_rows)
    return written.select("SEC_EJEC", "ROW_COUNT", "SHEETS")


def workbook_export(
    spark: SparkSession, source_dir: str, year: int = 2024, folder: str | None = None
) -> DataFrame:
    """Export ``year``'s spending as one workbook per executing unit."""
    folder = folder or run_folder(spark, "workbook_export")
    summary = export_unit_workbooks(read_table(spark, source_dir, "daily_spending"), f"{folder}/libros", year)
    summary.write.parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def read_workbook_table(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All sheets of every workbook below ``folder`` as one table: each sheet's first row
    names the columns; values are typed by ``schema`` (blank cells are NULL)."""
    grids = read_workbook_grids(spark, folder)
    names = [f.name for f in schema.fields]
    records = grid_records(grids, names, sheet_index=None)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((c if f.dataType.simpleString() == "string" else c.try_cast(f.dataType)).alias(f.name))
    return records.select(*cols)


def workbook_scan(
    spark: SparkSession, source_dir: str, year: int = 2024, folder: str | None = None
) -> DataFrame:
    """Export ``year``'s spending as unit workbooks, then read the folder back in parallel."""
    folder = folder or run_folder(spark, "workbook_scan")
    spending = read_table(spark, source_dir, "daily_spending")
    export_unit_workbooks(spending, f"{folder}/libros", year).write.parquet(f"{folder}/summary")
    return read_workbook_table(spark, f"{folder}/libros", spending.select(*SPENDING_COLUMNS).schema)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
SPENDING_ROWS_SQL = "SELECT * FROM daily_spending"

UNIT_WORKBOOKS_SQL = """
SELECT SEC_EJEC, count(*) AS ROW_COUNT, CAST(ceil(count(*) / 1048575.0) AS INTEGER) AS SHEETS
FROM daily_spending WHERE ANO_EJE = 2024 GROUP BY SEC_EJEC
"""

SPENDING_2024_TO_MILLIS_SQL = """
SELECT * REPLACE (date_trunc('millisecond', FECHA_CARGA) AS FECHA_CARGA)
FROM daily_spending WHERE ANO_EJE = 2024
"""
