"""Budget transmission log: status report, its history, coverage, delays and silences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.functions.dates import (
    as_date,
    format_datetime,
    null_text,
    previous_weekday_labels,
    report_date,
    sent_today_flag,
)
from caudal.functions.text import uppercase_columns
from caudal.sinks.workbooks import write_workbooks
from caudal.storage import read_table, run_folder

STATUS_COLUMNS = ["TRANS_ANNO", "SEC_EJEC", "FECHA", "HORA", "ENVIO_HOY", "CANTIDAD"]
DEFAULT_AS_OF = _dt.date(2024, 6, 30)


def latest_transmissions(log: DataFrame, since: int = 2020) -> DataFrame:
    """Per (year, unit) since ``since``: the latest generation time and, independently, the
    latest processing start. NULL years drop; a NULL unit is a group of its own."""
    return (
        log.where(F.col("i_trans_anno") >= since)
        .groupBy("i_trans_anno", "i_sec_ejec")
        .agg(
            F.max("dt_generacion_fecha").alias("max_generacion"),
            F.max("dt_proceso_inicio").alias("max_proceso"),
        )
    )


def status_from_latest(latest: DataFrame, as_of) -> DataFrame:
    """The report columns from ``latest_transmissions`` (names upper-cased last)."""
    report = latest.select(
        F.col("i_trans_anno").alias("trans_anno"),
        F.col("i_sec_ejec").alias("sec_ejec"),
        format_datetime(F.col("max_generacion"), "dd/MM/yyyy").alias("fecha"),
        format_datetime(F.col("max_proceso"), "HH:mm:ss").alias("hora"),
        sent_today_flag(F.col("max_generacion"), as_of).alias("envio_hoy"),
        null_text().alias("cantidad"),
    )
    return uppercase_columns(report)


def transmission_status(log: DataFrame, as_of=DEFAULT_AS_OF, since: int = 2020) -> DataFrame:
    """Latest transmission per budget year and unit, and whether it was generated on
    ``as_of``. The two maxima are taken first and formatted afterwards."""
    return status_from_latest(latest_transmissions(log, since), as_of)


def transmission_status_report(
    spark: SparkSession,
    source_dir: str,
    as_of=DEFAULT_AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """The status report, also exported as one workbook (sheet ``estado``, no index column)."""
    folder = folder or run_folder(spark, "transmission_status_report")
    transmission_status(read_table(spark, source_dir, "transmission_log"), as_of).write.parquet(
        f"{folder}/rows"
    )
    report = spark.read.parquet(f"{folder}/rows")
    exported = write_workbooks(
        report.withColumn("__report", F.lit("estado_transmisiones")),
        folder,
        key="__report",
        sheet_name="estado",
        columns=STATUS_COLUMNS,
    ).collect()
    if len(exported) != 1:
        raise RuntimeError(f"expected one report workbook, got {len(exported)}")
    return report


def transmission_status_as_logged(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date = _dt.date(2024, 6, 1),
    end: _dt.date = _dt.date(2024, 6, 30),
    since: int = 2020,
) -> DataFrame:
    """For each day D in [start, end], the status report with ``as_of = D`` built from the
    log rows recorded before D + 1 day.

    Maxima only grow as rows are recorded, so each group's maxima are taken per recording
    day (rows recorded before ``start`` share one bucket), turned into running maxima over
    the days, and each day's state is repeated until the group's next recording day. The
    window runs over at most one row per day of the period per group.
    """
    log = read_table(spark, source_dir, "transmission_log").where(
        F.col("i_trans_anno") >= since
    )
    start_c, end_c = as_date(start), as_date(end)
    rec_day = F.to_date("dt_registro")
    bucket = F.when(rec_day < start_c, start_c).otherwise(rec_day)
    daily = (
        log.where(rec_day <= end_c)
        .groupBy("i_trans_anno", "i_sec_ejec", bucket.alias("day"))
        .agg(
            F.max("dt_generacion_fecha").alias("g"),
            F.max("dt_proceso_inicio").alias("p"),
        )
    )
    key = ["i_trans_anno", "i_sec_ejec"]
    w = Window.partitionBy(*key).orderBy("day")
    running = daily.select(
        *key,
        "day",
        F.max("g").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("max_generacion"),
        F.max("p").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("max_proceso"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), end_c).alias("until"),
    )
    days = running.withColumn("AS_OF", F.explode(F.sequence("day", "until")))
    return days.select(
        "AS_OF",
        F.col("i_trans_anno").alias("TRANS_ANNO"),
        F.col("i_sec_ejec").alias("SEC_EJEC"),
        format_datetime(F.col("max_generacion"), "dd/MM/yyyy").alias("FECHA"),
        format_datetime(F.col("max_proceso"), "HH:mm:ss").alias("HORA"),
        F.when(F.to_date("max_generacion") == F.col("AS_OF"), "SI").otherwise("NO").alias(
            "ENVIO_HOY"
        ),
        null_text().alias("CANTIDAD"),
    )


def daily_transmission_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per generation day and budget year: units that transmitted, distinct transmissions
    and those that ended in error. Two partial aggregates, no distinct-count expansion."""
    log = read_table(spark, source_dir, "transmission_log").where(
        F.col("dt_generacion_fecha").isNotNull() & F.col("i_trans_anno").isNotNull()
    )
    rows = log.distinct()
    is_error = F.upper(F.btrim(F.col("s_estado"), F.lit(" "))) == "ERROR"
    per_unit = rows.groupBy(
        F.to_date("dt_generacion_fecha").alias("DIA"),
        F.col("i_trans_anno").alias("TRANS_ANNO"),
        "i_sec_ejec",
    ).agg(F.count("*").alias("n"), F.count_if(is_error).alias("e"))
    return per_unit.groupBy("DIA", "TRANS_ANNO").agg(
        F.count("i_sec_ejec").alias("UNIDADES"),
        F.sum("n").cast("bigint").alias("TRANSMISIONES"),
        F.sum("e").cast("bigint").alias("ERRORES"),
    )


def silent_units(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Units of the catalog with no generation dated in the ``days`` days ending on
    ``as_of``, with their latest generation on or before ``as_of``."""
    units = read_table(spark, source_dir, "exec_units")
    log = read_table(spark, source_dir, "transmission_log").where(
        F.col("i_sec_ejec").isNotNull() & F.col("dt_generacion_fecha").isNotNull()
    )
    day = F.to_date("dt_generacion_fecha")
    end = as_date(as_of)
    first = F.date_sub(end, days - 1)
    per_unit = log.where(day <= end).groupBy(F.col("i_sec_ejec").alias("SEC_EJEC")).agg(
        F.max("dt_generacion_fecha").alias("ULTIMA_GENERACION"),
        F.count_if(day >= first).alias("in_window"),
    )
    return (
        units.join(per_unit, "SEC_EJEC", "left")
        .where(F.coalesce(F.col("in_window"), F.lit(0)) == 0)
        .select("SEC_EJEC", "NOMBRE_EJECUTORA", "ULTIMA_GENERACION")
    )


def transmission_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per budget year of the seconds between
    generation and processing start (rank error well under 1% of the group)."""
    log = read_table(spark, source_dir, "transmission_log").where(
        F.col("i_trans_anno").isNotNull()
        & F.col("dt_generacion_fecha").isNotNull()
        & F.col("dt_proceso_inicio").isNotNull()
    )
    delay = (
        F.timestamp_diff("MICROSECOND", F.col("dt_generacion_fecha"), F.col("dt_proceso_inicio"))
        / F.lit(1e6)
    )
    q = log.groupBy(F.col("i_trans_anno").alias("TRANS_ANNO")).agg(
        F.count("*").alias("N"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], 10_000).alias("p"),
    )
    return q.select(
        "TRANS_ANNO",
        "N",
        F.col("p")[0].alias("P50"),
        F.col("p")[1].alias("P90"),
        F.col("p")[2].alias("P99"),
    )


def late_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per unit, distinct log rows recorded more than a day after the later of generation
    and processing start, and the worst lateness in hours."""
    log = read_table(spark, source_dir, "transmission_log").distinct()
    base = F.greatest("dt_generacion_fecha", "dt_proceso_inicio")
    lateness = F.timestamp_diff("MICROSECOND", base, F.col("dt_registro"))
    rows = log.where(base.isNotNull()).select("i_sec_ejec", lateness.alias("late_us"))
    return rows.groupBy(F.col("i_sec_ejec").alias("SEC_EJEC")).agg(
        F.count("*").alias("ROWS"),
        F.count_if(F.col("late_us") > 24 * 3600 * 1_000_000).alias("LATE_ROWS"),
        (F.max("late_us") / F.lit(3600e6)).alias("MAX_LATENESS_HOURS"),
    )


def reporting_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each generation day in the log: the report date and the labels of the three
    previous weekdays."""
    days = (
        read_table(spark, source_dir, "transmission_log")
        .where(F.col("dt_generacion_fecha").isNotNull())
        .select(F.to_date("dt_generacion_fecha").alias("DAY"))
        .distinct()
    )
    p1, p2, p3 = previous_weekday_labels(F.col("DAY"))
    return days.select(
        "DAY",
        report_date(F.col("DAY")).alias("REPORT_DATE"),
        p1.alias("PREVIOUS_1"),
        p2.alias("PREVIOUS_2"),
        p3.alias("PREVIOUS_3"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
TRANSMISSION_STATUS_SQL = """
SELECT i_trans_anno AS TRANS_ANNO, i_sec_ejec AS SEC_EJEC,
       strftime(max(dt_generacion_fecha), '%d/%m/%Y') AS FECHA,
       strftime(max(dt_proceso_inicio), '%H:%M:%S') AS HORA,
       CASE WHEN CAST(max(dt_generacion_fecha) AS DATE) = DATE '2024-06-30' THEN 'SI' ELSE 'NO' END AS ENVIO_HOY,
       CAST(NULL AS VARCHAR) AS CANTIDAD
FROM transmission_log WHERE i_trans_anno >= 2020 GROUP BY i_trans_anno, i_sec_ejec
"""

TRANSMISSION_STATUS_AS_LOGGED_SQL = """
SELECT CAST(d.D AS DATE) AS AS_OF, t.i_trans_anno AS TRANS_ANNO, t.i_sec_ejec AS SEC_EJEC,
       strftime(max(t.dt_generacion_fecha), '%d/%m/%Y') AS FECHA,
       strftime(max(t.dt_proceso_inicio), '%H:%M:%S') AS HORA,
       CASE WHEN CAST(max(t.dt_generacion_fecha) AS DATE) = CAST(d.D AS DATE) THEN 'SI' ELSE 'NO' END AS ENVIO_HOY,
       CAST(NULL AS VARCHAR) AS CANTIDAD
FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) d(D)
JOIN transmission_log t ON t.dt_registro < d.D + INTERVAL 1 DAY
WHERE t.i_trans_anno >= 2020
GROUP BY d.D, t.i_trans_anno, t.i_sec_ejec
"""

DAILY_TRANSMISSION_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM transmission_log
           WHERE dt_generacion_fecha IS NOT NULL AND i_trans_anno IS NOT NULL)
SELECT CAST(dt_generacion_fecha AS DATE) AS DIA, i_trans_anno AS TRANS_ANNO,
       count(DISTINCT i_sec_ejec) AS UNIDADES, count(*) AS TRANSMISIONES,
       count(*) FILTER (WHERE upper(trim(s_estado, ' ')) = 'ERROR') AS ERRORES
FROM r GROUP BY 1, 2
"""

SILENT_UNITS_SQL = """
SELECT u.SEC_EJEC, u.NOMBRE_EJECUTORA,
       (SELECT max(t.dt_generacion_fecha) FROM transmission_log t
        WHERE t.i_sec_ejec = u.SEC_EJEC AND CAST(t.dt_generacion_fecha AS DATE) <= DATE '2024-06-30') AS ULTIMA_GENERACION
FROM exec_units u
WHERE NOT EXISTS (SELECT 1 FROM transmission_log t WHERE t.i_sec_ejec = u.SEC_EJEC
                  AND CAST(t.dt_generacion_fecha AS DATE) BETWEEN DATE '2024-06-24' AND DATE '2024-06-30')
"""

LATE_LOG_ROWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM transmission_log),
b AS (SELECT i_sec_ejec, dt_registro,
             CASE WHEN dt_generacion_fecha IS NULL THEN dt_proceso_inicio
                  WHEN dt_proceso_inicio IS NULL THEN dt_generacion_fecha
                  ELSE greatest(dt_generacion_fecha, dt_proceso_inicio) END AS base FROM r)
SELECT i_sec_ejec AS SEC_EJEC, count(*) AS ROWS,
       count(*) FILTER (WHERE epoch_us(dt_registro) - epoch_us(base) > 86400000000) AS LATE_ROWS,
       max(epoch_us(dt_registro) - epoch_us(base)) / 3600e6 AS MAX_LATENESS_HOURS
FROM b WHERE base IS NOT NULL GROUP BY i_sec_ejec
"""

REPORTING_DATES_SQL = """
WITH d AS (SELECT DISTINCT CAST(dt_generacion_fecha AS DATE) AS DAY FROM transmission_log
           WHERE dt_generacion_fecha IS NOT NULL),
w AS (SELECT DAY, isodow(DAY) AS k FROM d)
SELECT DAY,
  CAST(DAY - CAST([2,0,0,0,0,0,1][k] AS INTEGER) AS DATE) AS REPORT_DATE,
  strftime(DAY - CAST([3,1,1,1,1,1,2][k] AS INTEGER), '%b-%d') AS PREVIOUS_1,
  strftime(DAY - CAST([4,4,2,2,2,2,3][k] AS INTEGER), '%b-%d') AS PREVIOUS_2,
  strftime(DAY - CAST([5,5,5,3,3,3,4][k] AS INTEGER), '%b-%d') AS PREVIOUS_3
FROM w
"""
