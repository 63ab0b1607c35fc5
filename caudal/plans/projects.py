"""Project history: execution records with their project's units, and what is derived from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.dates import effective_year, transaction_date
from caudal.functions.text import normalized_name
from caudal.operators.latest import rows_at_latest
from caudal.operators.sequences import next_in_order
from caudal.sinks.snapshots import merge_snapshot, read_snapshot
from caudal.sinks.tables import reload_table
from caudal.storage import read_table, run_folder

HISTORY_COLUMNS = [
    "COD_UNICO",
    "SEC_EJEC",
    "ANO_EJEC",
    "UNIDAD_OPMI_EJE",
    "UNIDAD_UEI_EJE",
    "UNIDAD_UF",
    "UNIDAD_OPMI_FYE",
    "UNIDAD_UEI_FYE",
    "UNIDAD_UF_FYE",
    "FEC_TRANSACCION",
]
UNIT_COLUMNS = ["UNIDAD_OPMI", "UNIDAD_UEI", "UNIDAD_UF"]


def project_history(history: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct history rows: each execution record left-joined to every project row with
    its id, effective year and transaction date, ten columns.

    Records without a project id skip the join (a NULL key matches nothing, and sending all
    NULL keys through a shuffle would put them in one task); they get NULL project units.
    """
    h = history.select(
        "ID_INVERSION",
        "COD_UNICO",
        "SEC_EJEC",
        effective_year(F.col("ANO_EJEC"), F.col("FEC_VERSION"), F.col("FEC_MODI")).alias(
            "ANO_EJEC"
        ),
        F.col("UNIDAD_OPMI").alias("UNIDAD_OPMI_EJE"),
        F.col("UNIDAD_UEI").alias("UNIDAD_UEI_EJE"),
        "UNIDAD_UF",
        transaction_date(F.col("FEC_MODI"), F.col("FEC_VERSION")).alias("FEC_TRANSACCION"),
    )
    p = projects.where(F.col("ID_PROYECTO").isNotNull()).select(
        F.col("ID_PROYECTO").alias("ID_INVERSION"),
        F.col("UNIDAD_OPMI").alias("UNIDAD_OPMI_FYE"),
        F.col("UNIDAD_UEI").alias("UNIDAD_UEI_FYE"),
        F.col("UNIDAD_UF").alias("UNIDAD_UF_FYE"),
    )
    keyed = h.where(F.col("ID_INVERSION").isNotNull()).join(p, "ID_INVERSION", "left")
    unkeyed = h.where(F.col("ID_INVERSION").isNull()).select(
        *h.columns,
        *[F.lit(None).cast("string").alias(c) for c in ("UNIDAD_OPMI_FYE", "UNIDAD_UEI_FYE", "UNIDAD_UF_FYE")],
    )
    return keyed.select(*HISTORY_COLUMNS).unionByName(unkeyed.select(*HISTORY_COLUMNS)).distinct()


def _history_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, source_dir, "execution_history"),
        read_table(spark, source_dir, "investment_projects"),
    )


def project_history_refresh(
    spark: SparkSession,
    source_dir: str,
    table: str = "historial_proyectos",
    root: str | None = None,
) -> DataFrame:
    """Rebuild the project history table from scratch and return its rows.

    Both sources are scanned in parallel; the target keeps its definition and ends up
    holding exactly the distinct history rows, whatever it held before.
    """
    rows = project_history(*_history_inputs(spark, source_dir))
    reload_table(rows, table, root or run_folder(spark, "project_history"))
    return spark.table(table)


def project_history_upsert(
    spark: SparkSession,
    source_dir: str,
    split: _dt.date = _dt.date(2021, 1, 1),
    folder: str | None = None,
) -> DataFrame:
    """Load the history of records modified before ``split`` (or never), then merge in the
    history of records modified on or after it, replacing those projects' rows."""
    history, projects = _history_inputs(spark, source_dir)
    folder = folder or run_folder(spark, "project_history_upsert")
    modified = F.col("FEC_MODI")
    old = history.where(modified.isNull() | (modified < F.lit(split)))
    new = history.where(modified >= F.lit(split))
    store = f"{folder}/historial"
    merge_snapshot(project_history(old, projects), store, "COD_UNICO")
    merge_snapshot(project_history(new, projects), store, "COD_UNICO")
    return read_snapshot(spark, store).select(*HISTORY_COLUMNS)


def latest_project_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows at each project's latest transaction date (all ties kept; a project
    without any date keeps all its rows)."""
    rows = project_history(*_history_inputs(spark, source_dir))
    return rows_at_latest(rows, ["COD_UNICO"], "FEC_TRANSACCION", keep_all_when_null=True)


def unit_periods(history: DataFrame) -> DataFrame:
    """Validity periods of each project's execution units: from each transaction date to the
    project's next later transaction date.

    The next date is looked up on the distinct (project, date) pairs, per project and month
    with the month borders carried by a one-row-per-month summary, so no task holds all
    dates of a project.
    """
    rows = (
        history.select(
            "COD_UNICO",
            *UNIT_COLUMNS,
            transaction_date(F.col("FEC_MODI"), F.col("FEC_VERSION")).alias("VALID_FROM"),
        )
        .where(F.col("VALID_FROM").isNotNull())
        .distinct()
    )
    dates = rows.select("COD_UNICO", "VALID_FROM").distinct()
    following = next_in_order(
        dates, ["COD_UNICO"], "VALID_FROM", F.date_trunc("month", F.col("VALID_FROM")), out="VALID_TO"
    )
    return rows.join(following, ["COD_UNICO", "VALID_FROM"]).select(
        "COD_UNICO", *UNIT_COLUMNS, "VALID_FROM", "VALID_TO"
    )


def project_unit_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return unit_periods(read_table(spark, source_dir, "execution_history"))


def history_year_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Execution records counted by where their effective year comes from."""
    h = read_table(spark, source_dir, "execution_history")
    source = (
        F.when(F.col("ANO_EJEC").isNotNull(), "stated")
        .when(F.col("FEC_VERSION").isNotNull(), "version")
        .when(F.col("FEC_MODI").isNotNull(), "modification")
        .otherwise("none")
    )
    per_project = h.groupBy(source.alias("YEAR_SOURCE"), "COD_UNICO").agg(F.count("*").alias("n"))
    return per_project.groupBy("YEAR_SOURCE").agg(
        F.sum("n").cast("bigint").alias("ROWS"), F.count("COD_UNICO").alias("PROJECTS")
    )


def unit_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit names written in several ways that normalise to the same text, with counts."""
    raw = _unit_name_counts(spark, source_dir)
    variants = raw.groupBy("NORMALIZED").agg(F.count("*").alias("VARIANTS")).where(
        F.col("VARIANTS") >= 2
    )
    return raw.join(variants, "NORMALIZED").select(
        "RAW_VALUE", "NORMALIZED", "VARIANTS", "OCCURRENCES"
    )


def _unit_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unit name as written in either table, how often, and its normalised form.

    Cells are counted per raw value first, so normalisation (a vectorised Python step)
    runs once per distinct value, not once per cell.
    """
    cells = None
    for name in ("execution_history", "investment_projects"):
        t = read_table(spark, source_dir, name)
        stacked = t.select(
            F.explode(F.array(*[F.col(c) for c in UNIT_COLUMNS])).alias("RAW_VALUE")
        ).where(F.col("RAW_VALUE").isNotNull())
        cells = stacked if cells is None else cells.unionByName(stacked)
    raw = cells.groupBy("RAW_VALUE").agg(F.count("*").alias("OCCURRENCES"))
    return raw.withColumn("NORMALIZED", normalized_name(F.col("RAW_VALUE")))


def unit_name_standardize(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the project registry and the execution history with one spelling per unit: its
    most frequent name in both tables, the first in code point order among equals. Returns
    the execution history as written.

    Only names that change are looked up. They are written first, so that Spark knows their
    size and broadcasts them where they are small.
    """
    folder = folder or run_folder(spark, "unit_name_standardize")
    names = _unit_name_counts(spark, source_dir)
    spelling = names.groupBy("NORMALIZED").agg(
        F.min(F.struct(-F.col("OCCURRENCES"), "RAW_VALUE"))["RAW_VALUE"].alias("SPELLING")
    )
    changed = names.join(spelling, "NORMALIZED").where("RAW_VALUE <> SPELLING")
    changed.select("RAW_VALUE", "SPELLING").write.parquet(f"{folder}/spellings")
    for table in ("investment_projects", "execution_history"):
        rows = read_table(spark, source_dir, table)
        columns = rows.columns
        for c in UNIT_COLUMNS:
            to = spark.read.parquet(f"{folder}/spellings").toDF(f"{c}_FROM", f"{c}_TO")
            rows = rows.join(to, F.col(c) == F.col(f"{c}_FROM"), "left")
        rows.select(
            *[F.coalesce(f"{c}_TO", c).alias(c) if c in UNIT_COLUMNS else c for c in columns]
        ).write.parquet(f"{folder}/{table}")
    return spark.read.parquet(f"{folder}/execution_history")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.
PROJECT_HISTORY_SQL = """
SELECT DISTINCT h.COD_UNICO, h.SEC_EJEC,
       CAST(COALESCE(h.ANO_EJEC, year(h.FEC_VERSION), year(h.FEC_MODI)) AS INTEGER) AS ANO_EJEC,
       h.UNIDAD_OPMI AS UNIDAD_OPMI_EJE, h.UNIDAD_UEI AS UNIDAD_UEI_EJE, h.UNIDAD_UF,
       p.UNIDAD_OPMI AS UNIDAD_OPMI_FYE, p.UNIDAD_UEI AS UNIDAD_UEI_FYE, p.UNIDAD_UF AS UNIDAD_UF_FYE,
       COALESCE(h.FEC_MODI, h.FEC_VERSION) AS FEC_TRANSACCION
FROM execution_history h LEFT JOIN investment_projects p ON p.ID_PROYECTO = h.ID_INVERSION
"""

PROJECT_HISTORY_UPSERT_SQL = """
WITH old_rows AS (
  SELECT DISTINCT h.COD_UNICO, h.SEC_EJEC,
         CAST(COALESCE(h.ANO_EJEC, year(h.FEC_VERSION), year(h.FEC_MODI)) AS INTEGER) AS ANO_EJEC,
         h.UNIDAD_OPMI AS UNIDAD_OPMI_EJE, h.UNIDAD_UEI AS UNIDAD_UEI_EJE, h.UNIDAD_UF,
         p.UNIDAD_OPMI AS UNIDAD_OPMI_FYE, p.UNIDAD_UEI AS UNIDAD_UEI_FYE, p.UNIDAD_UF AS UNIDAD_UF_FYE,
         COALESCE(h.FEC_MODI, h.FEC_VERSION) AS FEC_TRANSACCION
  FROM execution_history h LEFT JOIN investment_projects p ON p.ID_PROYECTO = h.ID_INVERSION
  WHERE h.FEC_MODI IS NULL OR h.FEC_MODI < TIMESTAMP '2021-01-01 00:00:00'),
new_rows AS (
  SELECT DISTINCT h.COD_UNICO, h.SEC_EJEC,
         CAST(COALESCE(h.ANO_EJEC, year(h.FEC_VERSION), year(h.FEC_MODI)) AS INTEGER) AS ANO_EJEC,
         h.UNIDAD_OPMI AS UNIDAD_OPMI_EJE, h.UNIDAD_UEI AS UNIDAD_UEI_EJE, h.UNIDAD_UF,
         p.UNIDAD_OPMI AS UNIDAD_OPMI_FYE, p.UNIDAD_UEI AS UNIDAD_UEI_FYE, p.UNIDAD_UF AS UNIDAD_UF_FYE,
         COALESCE(h.FEC_MODI, h.FEC_VERSION) AS FEC_TRANSACCION
  FROM execution_history h LEFT JOIN investment_projects p ON p.ID_PROYECTO = h.ID_INVERSION
  WHERE h.FEC_MODI >= TIMESTAMP '2021-01-01 00:00:00')
SELECT * FROM old_rows WHERE COD_UNICO NOT IN (SELECT COD_UNICO FROM new_rows)
UNION ALL SELECT * FROM new_rows
"""

LATEST_PROJECT_STATE_SQL = f"""
WITH hist AS ({PROJECT_HISTORY_SQL}),
m AS (SELECT COD_UNICO, max(FEC_TRANSACCION) AS mx FROM hist GROUP BY COD_UNICO)
SELECT hist.* FROM hist JOIN m USING (COD_UNICO)
WHERE hist.FEC_TRANSACCION = m.mx OR m.mx IS NULL
"""

PROJECT_UNIT_PERIODS_SQL = """
WITH r AS (
  SELECT DISTINCT COD_UNICO, UNIDAD_OPMI, UNIDAD_UEI, UNIDAD_UF,
         COALESCE(FEC_MODI, FEC_VERSION) AS VALID_FROM
  FROM execution_history WHERE COALESCE(FEC_MODI, FEC_VERSION) IS NOT NULL)
SELECT r.*, (SELECT min(r2.VALID_FROM) FROM r r2
             WHERE r2.COD_UNICO = r.COD_UNICO AND r2.VALID_FROM > r.VALID_FROM) AS VALID_TO
FROM r
"""

HISTORY_YEAR_SOURCES_SQL = """
SELECT CASE WHEN ANO_EJEC IS NOT NULL THEN 'stated' WHEN FEC_VERSION IS NOT NULL THEN 'version'
            WHEN FEC_MODI IS NOT NULL THEN 'modification' ELSE 'none' END AS YEAR_SOURCE,
       count(*) AS ROWS, count(DISTINCT COD_UNICO) AS PROJECTS
FROM execution_history GROUP BY 1
"""

UNIT_NAME_VARIANTS_SQL = """
WITH cells AS (
  SELECT UNIDAD_OPMI AS v FROM execution_history UNION ALL SELECT UNIDAD_UEI FROM execution_history
  UNION ALL SELECT UNIDAD_UF FROM execution_history UNION ALL SELECT UNIDAD_OPMI FROM investment_projects
  UNION ALL SELECT UNIDAD_UEI FROM investment_projects UNION ALL SELECT UNIDAD_UF FROM investment_projects),
raw AS (SELECT v AS RAW_VALUE, count(*) AS OCCURRENCES FROM cells WHERE v IS NOT NULL GROUP BY v),
norm AS (SELECT *, trim(regexp_replace(upper(strip_accents(RAW_VALUE)), '\\s+', ' ', 'g')) AS NORMALIZED FROM raw),
var AS (SELECT NORMALIZED, count(*) AS VARIANTS FROM norm GROUP BY NORMALIZED HAVING count(*) >= 2)
SELECT RAW_VALUE, NORMALIZED, VARIANTS, OCCURRENCES FROM norm JOIN var USING (NORMALIZED)
"""

UNIT_NAME_STANDARDIZE_SQL = """
WITH cells AS (
  SELECT unnest([UNIDAD_OPMI, UNIDAD_UEI, UNIDAD_UF]) AS v FROM execution_history
  UNION ALL SELECT unnest([UNIDAD_OPMI, UNIDAD_UEI, UNIDAD_UF]) FROM investment_projects),
names AS (SELECT v, trim(regexp_replace(upper(strip_accents(v)), '\\s+', ' ', 'g')) AS unit, count(*) AS n
          FROM cells WHERE v IS NOT NULL GROUP BY v),
s AS (SELECT v, first_value(v) OVER (PARTITION BY unit ORDER BY n DESC, v) AS spelling FROM names)
SELECT ID_INVERSION, COD_UNICO, SEC_EJEC, ANO_EJEC, FEC_VERSION, FEC_MODI,
       a.spelling AS UNIDAD_OPMI, b.spelling AS UNIDAD_UEI, c.spelling AS UNIDAD_UF
FROM execution_history h LEFT JOIN s a ON a.v = h.UNIDAD_OPMI LEFT JOIN s b ON b.v = h.UNIDAD_UEI
LEFT JOIN s c ON c.v = h.UNIDAD_UF
"""
