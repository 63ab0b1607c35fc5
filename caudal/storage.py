"""Where jobs keep what they write.

Jobs that load tables, write files or keep streaming checkpoints need a folder that
every executor can reach. The cluster names one in ``spark.checkpoint.dir``; jobs place
their output below it, one fresh folder per run, so concurrent or repeated runs never
overwrite each other's files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared root for one run of ``job``."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/caudal/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

