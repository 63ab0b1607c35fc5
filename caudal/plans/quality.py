"""Profiling, cleaning and typed loads of whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import map_text_columns, sanitize_delimiters as _sanitize
from caudal.functions.text import strip_newlines_trim
from caudal.operators.profiling import (
    column_statistics,
    create_table_statement,
    profile_types,
    profiled_columns,
    repeated_rows,
    text_defects,
    width_check,
)
from caudal.sinks.tables import create_table, replace_table
from caudal.storage import read_table, run_folder

PROFILED_TABLES = (
    "daily_spending",
    "execution_history",
    "investment_projects",
    "transmission_log",
    "resource_samples",
    "exec_units",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL type and text widths of every column of the budget tables (one scan each)."""
    return _union(
        [profile_types(read_table(spark, source_dir, t), t) for t in PROFILED_TABLES]
    ).drop("ALL_NULL")


def profile_column_types_nullable(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``profile_column_types`` with the transmission-load rules: timestamps keep the
    time of day and columns whose values are all NULL become VARCHAR(1)."""
    return _union(
        [
            profile_types(read_table(spark, source_dir, t), t, nullable_rule=True)
            for t in PROFILED_TABLES
        ]
    ).select("TABLE_NAME", "COLUMN_NAME", "POSITION", "SQL_TYPE", "NULLS", "ALL_NULL")


def create_table_from_profile(
    spark: SparkSession, source_dir: str, table: str = "gasto_diario", folder: str | None = None
) -> DataFrame:
    """Produce the CREATE TABLE statement fitted to the spending feed and create the empty
    table with those columns and types (a Parquet table below the run folder)."""
    folder = folder or run_folder(spark, "create_table_from_profile")
    columns = profiled_columns(read_table(spark, source_dir, "daily_spending"))
    ddl = create_table_statement(table, columns)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, columns, f"{folder}/{table}")
    return spark.createDataFrame([(table, ddl)], "TABLE_NAME string, DDL string")


def append_width_check(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Text columns of the spending feed whose ``year`` rows would not fit the widths of a
    target created from the earlier years."""
    s = read_table(spark, source_dir, "daily_spending")
    return width_check(s.where(F.col("ANO_EJE") < year), s.where(F.col("ANO_EJE") == year))


def table_statistics(
    spark: SparkSession, source_dir: str, table: str = "gasto_diario_stats"
) -> DataFrame:
    """Gather statistics for the spending table in the catalog (for the optimizer) and
    return exact per-column statistics."""
    path = f"{source_dir.rstrip('/')}/daily_spending.parquet"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return column_statistics(spark.table(table))


REPEAT_TABLES = (
    "investment_projects",
    "execution_history",
    "transmission_log",
    "resource_samples",
    "file_manifest",
    "daily_spending",
)


def repeated_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each raw table."""
    return _union([repeated_rows(read_table(spark, source_dir, t), t) for t in REPEAT_TABLES])


def text_defect_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line breaks, pipes, padding, non-ASCII characters and longest values per text column."""
    return _union(
        [
            text_defects(read_table(spark, source_dir, t), t)
            for t in ("daily_spending", "investment_projects", "execution_history")
        ]
    )


def sanitize_delimiters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spending feed with each LF, CR and '|' in text replaced by '+'."""
    return map_text_columns(read_table(spark, source_dir, "daily_spending"), _sanitize)


def trim_strip_newlines(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """The spending feed with line breaks removed and edge spaces trimmed in every text
    column, written as a new table (never over the table being read)."""
    folder = folder or run_folder(spark, "trim_strip_newlines")
    cleaned = map_text_columns(read_table(spark, source_dir, "daily_spending"), strip_newlines_trim)
    cleaned.write.parquet(f"{folder}/gasto_limpio")
    return spark.read.parquet(f"{folder}/gasto_limpio")


# Codes that refer to another table: child table and column, parent table and column.
REFERENCES = (
    ("execution_history", "SEC_EJEC", "exec_units", "SEC_EJEC"),
    ("execution_history", "ID_INVERSION", "investment_projects", "ID_PROYECTO"),
    ("transmission_log", "i_sec_ejec", "exec_units", "SEC_EJEC"),
    ("daily_spending", "SEC_EJEC", "exec_units", "SEC_EJEC"),
    ("daily_spending", "COD_UNICO", "investment_projects", "COD_UNICO"),
)


def reference_check(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """For each reference between the budget tables, the rows whose code is null or unknown
    to the parent table. All unknown codes are written to the folder ``unknown_codes`` with
    their reference and row count.

    Rows are counted per code before they meet the parent's codes, so a frequent code is one
    row in the join.
    """
    folder = folder or run_folder(spark, "reference_check")
    counted = []
    for child, code, parent, key in REFERENCES:
        known = read_table(spark, source_dir, parent).select(F.col(key).alias("CODE")).distinct()
        codes = read_table(spark, source_dir, child).groupBy(F.col(code).alias("CODE")).agg(F.count("*").alias("N"))
        counted.append(codes.join(known.withColumn("KNOWN", F.lit(True)), "CODE", "left").select(
            F.lit(f"{child}.{code}").alias("CHILD"), F.lit(f"{parent}.{key}").alias("PARENT"), "CODE", "N",
            (F.col("CODE").isNotNull() & F.col("KNOWN").isNull()).alias("UNKNOWN"),
        ))
    _union(counted).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    codes.where("UNKNOWN").select("CHILD", "PARENT", "CODE", F.col("N").alias("ROW_COUNT")).write.parquet(
        f"{folder}/unknown_codes"
    )
    references = spark.createDataFrame(
        [(f"{c}.{code}", f"{p}.{key}") for c, code, p, key in REFERENCES], "CHILD string, PARENT string"
    )
    return references.join(codes, ["CHILD", "PARENT"], "left").groupBy("CHILD", "PARENT").agg(
        F.coalesce(F.sum("N"), F.lit(0)).alias("ROW_COUNT"),
        F.coalesce(F.sum(F.when(F.col("CODE").isNull(), F.col("N"))), F.lit(0)).alias("NULL_ROWS"),
        F.coalesce(F.sum(F.when(F.col("UNKNOWN"), F.col("N"))), F.lit(0)).alias("UNKNOWN_ROWS"),
        F.count_if("UNKNOWN").alias("UNKNOWN_CODES"),
    )


# Declared column types of the project registry table.
PROJECT_REGISTRY_TYPES = {
    "ID_PROYECTO": "BIGINT",
    "COD_UNICO": "BIGINT",
    "NOMBRE_INVERSION": "VARCHAR(4000)",
    "UNIDAD_OPMI": "VARCHAR(200)",
    "UNIDAD_UEI": "VARCHAR(200)",
    "UNIDAD_UF": "VARCHAR(200)",
    "MONTO_VIABLE": "DOUBLE",
    "ESTADO": "VARCHAR(20)",
    "FEC_REGISTRO": "TIMESTAMP_NTZ",
}


def declared_type_replace_load(
    spark: SparkSession,
    source_dir: str,
    column_types: dict[str, str] | None = None,
    table: str = "registro_proyectos",
    folder: str | None = None,
) -> DataFrame:
    """Replace the registry table with the given column types and every registry row.
    A value longer than its declared width fails the run before the table is touched."""
    folder = folder or run_folder(spark, "declared_type_replace_load")
    rows = read_table(spark, source_dir, "investment_projects")
    replace_table(rows, table, folder, column_types or PROJECT_REGISTRY_TYPES)
    return spark.table(table)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_SPENDING_TEXT = ("FUENTE_FINANC", "GENERICA", "ESPECIFICA_DET", "META_NOMBRE", "ARCHIVO")


def _spending_select(text_expr: str) -> str:
    cols = [
        "ANO_EJE", "MES_EJE", "SEC_EJEC", "SEC_FUNC", "COD_UNICO", "FUENTE_FINANC",
        "ID_CLASIFICADOR", "GENERICA", "ESPECIFICA_DET", "META_NOMBRE", "MONTO_PIA", "MONTO_PIM",
        "MONTO_CERTIFICADO", "MONTO_DEVENGADO", "MONTO_GIRADO", "FECHA_CARGA", "ARCHIVO",
    ]
    return "SELECT " + ", ".join(
        (text_expr.format(c=c) + f" AS {c}") if c in _SPENDING_TEXT else c for c in cols
    ) + " FROM daily_spending"


SANITIZED_SPENDING_SQL = _spending_select("translate({c}, chr(10) || chr(13) || '|', '+++')")

TRIMMED_SPENDING_SQL = _spending_select(
    "trim(replace(replace({c}, chr(13), ''), chr(10), ''), ' ')"
)

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, count(*) AS ROWS, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS DISTINCT_ROWS, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS REPEATED_ROWS FROM {t}"
    for t in REPEAT_TABLES
)

APPEND_WIDTH_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS COLUMN_NAME, "
    f"CAST(greatest(COALESCE(max(length({c})) FILTER (WHERE ANO_EJE < 2024), 0), 1) AS INTEGER) AS TARGET_WIDTH, "
    f"CAST(COALESCE(max(length({c})) FILTER (WHERE ANO_EJE = 2024), 0) AS INTEGER) AS BATCH_WIDTH, "
    f"COALESCE(max(length({c})) FILTER (WHERE ANO_EJE = 2024), 0) <= "
    f"greatest(COALESCE(max(length({c})) FILTER (WHERE ANO_EJE < 2024), 0), 1) AS FITS "
    f"FROM daily_spending"
    for c in _SPENDING_TEXT
)

PROJECT_REGISTRY_SQL = "SELECT * FROM investment_projects"

REFERENCE_CHECK_SQL = """
WITH r AS (
  SELECT 'execution_history.SEC_EJEC' AS CHILD, 'exec_units.SEC_EJEC' AS PARENT, SEC_EJEC AS c,
         SEC_EJEC IN (SELECT SEC_EJEC FROM exec_units WHERE SEC_EJEC IS NOT NULL) AS known FROM execution_history
  UNION ALL SELECT 'execution_history.ID_INVERSION', 'investment_projects.ID_PROYECTO', ID_INVERSION,
         ID_INVERSION IN (SELECT ID_PROYECTO FROM investment_projects WHERE ID_PROYECTO IS NOT NULL) FROM execution_history
  UNION ALL SELECT 'transmission_log.i_sec_ejec', 'exec_units.SEC_EJEC', i_sec_ejec,
         i_sec_ejec IN (SELECT SEC_EJEC FROM exec_units WHERE SEC_EJEC IS NOT NULL) FROM transmission_log
  UNION ALL SELECT 'daily_spending.SEC_EJEC', 'exec_units.SEC_EJEC', SEC_EJEC,
         SEC_EJEC IN (SELECT SEC_EJEC FROM exec_units WHERE SEC_EJEC IS NOT NULL) FROM daily_spending
  UNION ALL SELECT 'daily_spending.COD_UNICO', 'investment_projects.COD_UNICO', COD_UNICO,
         COD_UNICO IN (SELECT COD_UNICO FROM investment_projects WHERE COD_UNICO IS NOT NULL) FROM daily_spending)
SELECT CHILD, PARENT, count(*) AS ROW_COUNT, count(*) FILTER (WHERE c IS NULL) AS NULL_ROWS,
       count(*) FILTER (WHERE c IS NOT NULL AND NOT known) AS UNKNOWN_ROWS,
       count(DISTINCT c) FILTER (WHERE c IS NOT NULL AND NOT known) AS UNKNOWN_CODES
FROM r GROUP BY ALL
"""
