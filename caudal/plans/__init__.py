"""End-to-end jobs over the budget tables.

Each public job takes ``(spark, source_dir)``: ``source_dir`` holds one Parquet folder or
file per table (``<name>.parquet``). Jobs with load steps write below the shared folder
named by ``spark.checkpoint.dir``.
"""
