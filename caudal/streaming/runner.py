"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_until_idle(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now through ``process(batch_df, batch_id)`` and stop.

    A later call with the same ``checkpoint`` continues where this one stopped.
    """
    writer = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored table ``name`` as a stream: its files in the order they were added, at most
    ``files_per_batch`` in a micro-batch. Spark's tasks read the table where it lies."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream takes a folder or a pattern; the pattern also serves tables of one file.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{name}.parquet}}")
