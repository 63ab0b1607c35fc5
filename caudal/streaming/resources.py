"""Resource samples as a stream: stored once, alerts reported, hourly alert windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.monitoring import sample_breaches, to_gibibytes
from caudal.plans.resources import ALERT_COLUMNS, BREACH_SQL, SAMPLE_COLUMNS, alerts, report_blocks
from caudal.sinks.partitions import batch_folder, read_batches
from caudal.sinks.reports import append_reports
from caudal.storage import run_folder
from caudal.streaming.runner import run_until_idle, table_stream

ALERT_DDL = (
    "SAMPLE_TS timestamp_ntz, HOST string, IP string, CPU double, RAM double, "
    "FREE_E_GB double, FREE_C_GB double, TBS_FREE_GB double"
)
WINDOW_DDL = (
    "HOST string, WINDOW_START timestamp_ntz, WINDOW_END timestamp_ntz, SAMPLES bigint, "
    "ALERTS bigint, MAX_CPU double, MAX_RAM double, MIN_FREE_E_GB double"
)


def alert_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """One micro-batch of the alert stream: the samples, the alert rows and the day-named
    text reports, each written under the batch's own folder (a replay replaces them)."""
    batch = batch.select(*SAMPLE_COLUMNS).persist()
    try:
        batch.write.mode("overwrite").parquet(batch_folder(f"{folder}/store", batch_id))
        found = alerts(batch)
        found.write.mode("overwrite").parquet(batch_folder(f"{folder}/alerts", batch_id))
        append_reports(report_blocks(found), folder, f"batch-{batch_id}")
    finally:
        batch.unpersist()


def run_alert_stream(samples: DataFrame, folder: str) -> None:
    """Store every streamed sample once and report alerts (see ``alert_batch``)."""
    run_until_idle(samples, lambda b, i: alert_batch(b, i, folder), f"{folder}/checkpoint")


def stored_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(
        spark,
        f"{folder}/store",
        "SAMPLE_TS timestamp_ntz, HOST string, IP string, CPU double, RAM double, "
        "DISK_E bigint, DISK_C bigint, FREE_E bigint, FREE_C bigint, TBS_FREE_MB bigint",
    )


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/alerts", ALERT_DDL).select(*ALERT_COLUMNS)


def alert_window_stream(samples: DataFrame) -> DataFrame:
    """Hourly windows per host, as a stream of those that each micro-batch changed.

    Distinct samples and window totals live in Spark's state store, keyed by sample and by
    host and hour, so a batch reads and writes only the state of its own keys. Rows of any
    lateness count, so there is no watermark and the state grows with the stored samples;
    the RocksDB state store keeps it on disk.
    """
    # Plain arithmetic keeps the naive time type and needs no time zone.
    hour = F.expr("SAMPLE_TS - make_dt_interval(0, 0, minute(SAMPLE_TS), extract(SECOND FROM SAMPLE_TS))")
    windows = samples.select(*SAMPLE_COLUMNS).dropDuplicates().groupBy("HOST", hour.alias("WINDOW_START"))
    return windows.agg(
        F.count(F.lit(1)).alias("SAMPLES"),
        F.count_if(sample_breaches()).alias("ALERTS"),
        F.max("CPU").alias("MAX_CPU"),
        F.max("RAM").alias("MAX_RAM"),
        to_gibibytes(F.min("FREE_E")).alias("MIN_FREE_E_GB"),
    ).withColumn("WINDOW_END", F.col("WINDOW_START") + F.expr("INTERVAL 1 HOUR"))


def window_batch(changed: DataFrame, batch_id: int, folder: str) -> None:
    """Write the windows that one micro-batch changed; a replay replaces them."""
    changed.write.mode("overwrite").parquet(batch_folder(f"{folder}/windows", batch_id))


def run_window_alerts(samples: DataFrame, folder: str) -> None:
    """Keep the hourly windows of the sample stream (see ``alert_window_stream``)."""
    run_until_idle(
        alert_window_stream(samples), lambda b, i: window_batch(b, i, folder), f"{folder}/checkpoint", output_mode="update"
    )


def alert_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows holding at least one alerting sample, as the latest batch left them."""
    names = [c.split(" ")[0] for c in WINDOW_DDL.split(", ")]
    values = [n for n in names if n not in ("HOST", "WINDOW_START")]
    written = read_batches(spark, f"{folder}/windows", f"{WINDOW_DDL}, batch_id int")
    last = written.groupBy("HOST", "WINDOW_START").agg(F.max(F.struct("batch_id", *values)).alias("last"))
    return last.select("HOST", "WINDOW_START", "last.*").where("ALERTS >= 1").select(*names)


def resource_alert_stream(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Store and report the sample table as a stream. Given the folder of an earlier run, only
    files added to the table since are read."""
    folder = folder or run_folder(spark, "resource_alert_stream")
    run_alert_stream(table_stream(spark, source_dir, "resource_samples"), folder)
    return stream_alerts(spark, folder)


def resource_window_alerts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly alert windows of the sample table, read as a stream. Given the folder of an earlier
    run, only files added to the table since are read."""
    folder = folder or run_folder(spark, "resource_window_alerts")
    run_window_alerts(table_stream(spark, source_dir, "resource_samples"), folder)
    return alert_windows(spark, folder)


# Reference SQL (DuckDB dialect) for the hourly alert windows: distinct samples per host
# and hour, kept when the hour holds an alerting sample.
RESOURCE_WINDOW_ALERTS_SQL = f"""
SELECT HOST, date_trunc('hour', SAMPLE_TS) AS WINDOW_START,
       date_trunc('hour', SAMPLE_TS) + INTERVAL 1 HOUR AS WINDOW_END,
       count(*) AS SAMPLES, count(*) FILTER (WHERE {BREACH_SQL}) AS ALERTS,
       max(CPU) AS MAX_CPU, max(RAM) AS MAX_RAM, round_even(min(FREE_E) / 1073741824.0, 1) AS MIN_FREE_E_GB
FROM (SELECT DISTINCT * FROM resource_samples) GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE {BREACH_SQL}) >= 1
"""
