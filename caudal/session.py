"""Making the package importable on executors.

Vectorised Python steps (Pandas UDFs, ``mapInPandas``, ``applyInPandas``) run in executor
Python workers, which must be able to import ``caudal``. On a cluster the package is
normally shipped with ``spark-submit --py-files``; ``ship_package`` does the same from a
running session by zipping the installed package and adding it with ``addPyFile``.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def is_shipped(spark: SparkSession) -> bool:
    """Whether ``ship_package`` already ran for this session's SparkContext."""
    return id(spark.sparkContext) in _SHIPPED


def ship_package(spark: SparkSession, folder: str) -> None:
    """Zip this package into ``folder`` (a local folder of the driver) and add it to the
    Python path of every executor. Calling it again in the same session does nothing."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "caudal.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
