"""Incremental ingestion of delivered spending files (plain CSV and ZIP archives)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.plans.files import SPENDING_FILE_FIELDS, typed_spending_records
from caudal.sinks.partitions import batch_folder, read_batches
from caudal.sources.archives import expand_archives
from caudal.sources.delimited import parse_delimited
from caudal.storage import run_folder
from caudal.streaming.runner import run_until_idle, table_stream

RECORD_DDL = "PATH string, MODIFIED_AT timestamp_ntz, MEMBER string, RECORD_NO bigint, " + ", ".join(
    f"{n} {t}" for n, t in SPENDING_FILE_FIELDS.items()
)
QUARANTINE_DDL = "PATH string, MODIFIED_AT timestamp_ntz, MEMBER string, REASON string"


def _sources(deliveries: DataFrame) -> DataFrame:
    """Plain CSV deliveries and every member of ZIP deliveries, with an error per
    unreadable archive; empty files, RAR files and others give nothing to parse."""
    lower = F.lower(F.col("path"))
    plain = deliveries.where(lower.endswith(".csv")).select(
        F.col("path").alias("PATH"),
        F.col("modified_at").alias("MODIFIED_AT"),
        F.lit(None).cast("string").alias("MEMBER"),
        F.col("content").alias("CONTENT"),
        F.lit(None).cast("string").alias("ERROR"),
    )
    members = expand_archives(deliveries.where(lower.endswith(".zip"))).select(
        F.col("ARCHIVE_PATH").alias("PATH"),
        F.col("ARCHIVE_MODIFIED").alias("MODIFIED_AT"),
        "MEMBER",
        "CONTENT",
        "ERROR",
    )
    return plain.unionByName(members)


def delivery_stream(
    spark: SparkSession, landing: str, archive: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Deliveries landing as files below ``landing`` (any depth), as a stream of
    (path, modified_at, content) for ``run_file_ingest``.

    With ``archive``, Spark moves each file there once its micro-batch is committed, so the
    landing folder only holds what is still to be processed. A file rewritten at the same
    path is not read again by the file source, so each delivery should land under a path
    of its own (for example a dated folder).
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(landing).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content"
    )


def ingest_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Parse one micro-batch of deliveries (path, modified_at, content) into typed records
    under the batch's own folder; unreadable files go to the quarantine with the reason."""
    batch = batch.select("path", "modified_at", "content").persist()
    try:
        records = parse_delimited(_sources(batch), error_col="ERROR").persist()
        typed_spending_records(records).write.mode("overwrite").parquet(
            batch_folder(f"{folder}/records", batch_id)
        )
        lower = F.lower(F.col("path"))
        skipped = batch.where(~lower.endswith(".csv") & ~lower.endswith(".zip")).select(
            F.col("path").alias("PATH"),
            F.col("modified_at").alias("MODIFIED_AT"),
            F.lit(None).cast("string").alias("MEMBER"),
            F.lit("not a CSV file or ZIP archive").alias("REASON"),
        )
        bad = records.where("ERROR IS NOT NULL").select("PATH", "MODIFIED_AT", "MEMBER", F.col("ERROR").alias("REASON"))
        bad.unionByName(skipped).write.mode("overwrite").parquet(batch_folder(f"{folder}/quarantine", batch_id))
        records.unpersist()
    finally:
        batch.unpersist()


def run_file_ingest(deliveries: DataFrame, folder: str) -> None:
    """Ingest streamed deliveries (see ``ingest_batch``). The checkpoint records which
    deliveries were processed, so a restart neither repeats nor skips one."""
    run_until_idle(deliveries, lambda b, i: ingest_batch(b, i, folder), f"{folder}/checkpoint")


def ingested_records(spark: SparkSession, folder: str) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in RECORD_DDL.split(",")]
    return read_batches(spark, f"{folder}/records", RECORD_DDL).select(*names)


def quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/quarantine", QUARANTINE_DDL)


def incremental_file_ingest(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest the table of deliveries as a stream. Given the folder of an earlier run, only
    deliveries added to the table since are read."""
    folder = folder or run_folder(spark, "incremental_file_ingest")
    run_file_ingest(table_stream(spark, source_dir, "file_drops"), folder)
    return ingested_records(spark, folder)
