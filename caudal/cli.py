"""Command line: run one job over a folder of tables and write or show its result.

    spark-submit --py-files caudal.zip -m caudal JOB SOURCE_DIR [--output PATH] [--show N]

Without ``--output`` the first rows are printed. Jobs with load steps write below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from caudal.plans import (
    backlog,
    donations,
    duplicates,
    exports,
    files,
    project_spending,
    projects,
    quality,
    registers,
    resources,
    scripts,
    spending,
    transmissions,
)

_MODULES = (
    backlog, donations, duplicates, exports, files, project_spending, projects, quality, registers, resources, scripts,
    spending, transmissions,
)


def available_jobs() -> dict:
    """Public functions of the plan modules whose first two parameters are
    ``(spark, source_dir)``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="caudal", description="Run a caudal job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"caudal-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
