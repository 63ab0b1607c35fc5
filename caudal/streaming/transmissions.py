"""The transmission status report kept current over a stream of log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.plans.transmissions import DEFAULT_AS_OF, STATUS_COLUMNS, latest_transmissions, status_from_latest
from caudal.sinks.partitions import merge_by_key, read_batches
from caudal.storage import run_folder
from caudal.streaming.runner import run_until_idle, table_stream

LATEST_DDL = "i_trans_anno int, i_sec_ejec bigint, max_generacion timestamp_ntz, max_proceso timestamp_ntz"


def run_status_stream(log: DataFrame, folder: str, since: int = 2020) -> None:
    """Maintain the latest transmission times from a stream of log rows.

    The per-group maxima live in the checkpointed aggregation state; every micro-batch
    emits the groups it changed and merges them into the status folder by (year, unit),
    rewriting only the years it touched. Maxima ignore repeated rows, and a replayed batch
    merges the same rows again, so restarts neither lose nor double-count.
    """
    run_until_idle(
        latest_transmissions(log, since), lambda b, i: status_batch(b, i, folder), f"{folder}/checkpoint", output_mode="update"
    )


def status_batch(latest: DataFrame, batch_id: int, folder: str) -> None:
    """Merge one micro-batch of updated (year, unit) maxima into the status folder."""
    merge_by_key(latest, f"{folder}/latest", ["i_trans_anno", "i_sec_ejec"], ["i_trans_anno"], f"{folder}/staging/{batch_id}")


def status_table(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The status report on the day ``as_of``, which decides what was sent today also for
    groups without new log rows."""
    return status_from_latest(read_batches(spark, f"{folder}/latest", LATEST_DDL), as_of).select(*STATUS_COLUMNS)


def transmission_status_stream(spark: SparkSession, source_dir: str, folder: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The status report of the transmission log, read as a stream. Given the folder of an
    earlier run, only files added to the log since are read."""
    folder = folder or run_folder(spark, "transmission_status_stream")
    run_status_stream(table_stream(spark, source_dir, "transmission_log"), folder)
    return status_table(spark, folder, as_of)
