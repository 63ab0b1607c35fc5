"""The budget status kept current over the stream of the spending feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.latest import current_spending_records
from caudal.plans.spending import CURRENT_SPENDING_SQL
from caudal.sinks.snapshots import merge_snapshot, read_snapshot
from caudal.storage import read_table, run_folder
from caudal.streaming.runner import run_until_idle, table_stream

AMOUNTS = ["PIA", "PIM", "CERTIFICADO", "DEVENGADO", "GIRADO"]
STATUS_COLUMNS = ["ANO_EJE", "PLIEGO", "FUENTE_FINANC", *AMOUNTS, "AVANCE"]


def _sums(prefix: str) -> list:
    return [F.coalesce(F.sum(f"{prefix}{a}"), F.lit(0.0)).alias(a) for a in AMOUNTS]


def monthly_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("PERIODO", "ANO_EJE", "SEC_EJEC", "FUENTE_FINANC").agg(*_sums("MONTO_"))


def budget_status(totals: DataFrame, units: DataFrame) -> DataFrame:
    """Amounts per year, budget entity and funding source, and the share of the budget spent."""
    names = units.select("SEC_EJEC", "PLIEGO")
    status = totals.join(names, "SEC_EJEC", "left").groupBy("ANO_EJE", "PLIEGO", "FUENTE_FINANC").agg(*_sums(""))
    return status.withColumn("AVANCE", F.when(F.col("PIM") != 0, F.col("DEVENGADO") / F.col("PIM")))


def _with_period(feed: DataFrame) -> DataFrame:
    return feed.withColumn("PERIODO", F.col("ANO_EJE") * 100 + F.col("MES_EJE"))


def create_budget_tables(feed: DataFrame, units: DataFrame, folder: str) -> None:
    """Empty tables for the records, monthly totals and status of ``feed``, where there are none."""
    records = _with_period(feed)
    totals = monthly_totals(records)
    merge_snapshot(records, f"{folder}/records", "PERIODO")
    merge_snapshot(totals, f"{folder}/totals", "PERIODO")
    merge_snapshot(budget_status(totals, units), f"{folder}/status", "ANO_EJE")


def budget_batch(batch: DataFrame, units: DataFrame, folder: str) -> None:
    """Bring the stored records, monthly totals and status up to date with new feed rows.

    Only months and years in the batch are read and written. Each table changes in one step,
    and the same rows merged again change nothing, so a batch that failed half-way can be
    repeated.
    """
    spark, rows = batch.sparkSession, _with_period(batch)
    calendar = rows.select("PERIODO", "ANO_EJE").distinct().collect()  # one row for each month of the feed
    months, years = [r.PERIODO for r in calendar], sorted({r.ANO_EJE for r in calendar})

    def stored(table: str, column: str, values: list) -> DataFrame:
        return read_snapshot(spark, f"{folder}/{table}").where(F.col(column).isin(values))

    known = stored("records", "PERIODO", months).select(*rows.columns)
    merge_snapshot(current_spending_records(known.unionByName(rows)), f"{folder}/records", "PERIODO")
    merge_snapshot(monthly_totals(stored("records", "PERIODO", months)), f"{folder}/totals", "PERIODO")
    merge_snapshot(budget_status(stored("totals", "ANO_EJE", years), units), f"{folder}/status", "ANO_EJE")


def budget_status_stream(
    spark: SparkSession, source_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The budget status after all feed rows so far, read as a stream. A newer load of a record
    replaces the older one in the totals, in whatever order they arrive. Given the folder of an
    earlier run, only files added to the feed since are read."""
    folder = folder or run_folder(spark, "budget_status_stream")
    units = read_table(spark, source_dir, "exec_units")
    feed = table_stream(spark, source_dir, "daily_spending", files_per_batch)
    create_budget_tables(spark.createDataFrame([], feed.schema), units, folder)
    run_until_idle(feed, lambda batch, _: budget_batch(batch, units, folder), f"{folder}/checkpoint")
    return read_snapshot(spark, f"{folder}/status").select(*STATUS_COLUMNS)


# Reference SQL (DuckDB dialect) stating the final status.
BUDGET_STATUS_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL})
SELECT ANO_EJE, PLIEGO, FUENTE_FINANC, COALESCE(sum(MONTO_PIA), 0) AS PIA, COALESCE(sum(MONTO_PIM), 0) AS PIM,
       COALESCE(sum(MONTO_CERTIFICADO), 0) AS CERTIFICADO, COALESCE(sum(MONTO_DEVENGADO), 0) AS DEVENGADO,
       COALESCE(sum(MONTO_GIRADO), 0) AS GIRADO,
       CASE WHEN COALESCE(sum(MONTO_PIM), 0) <> 0 THEN COALESCE(sum(MONTO_DEVENGADO), 0) / sum(MONTO_PIM) END AS AVANCE
FROM cur LEFT JOIN exec_units USING (SEC_EJEC) GROUP BY ANO_EJE, PLIEGO, FUENTE_FINANC
"""
