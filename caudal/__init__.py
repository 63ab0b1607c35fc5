"""caudal: PySpark jobs for ingesting, cleaning, profiling and loading public-budget data.

The package is organised by role:

* ``functions``  - Column expressions (dates, text cleaning, resource units and limits).
* ``operators``  - DataFrame transforms reused by several jobs (latest rows per key,
  type profiles, ordered-sequence helpers, merges).
* ``sources``    - readers for delimited text, archives, workbooks, sheet grids,
  file listings and JDBC databases.
* ``sinks``      - table loads (replace, append, full refresh, declared types), delimited
  text, workbooks and files written from executors.
* ``plans``      - end-to-end jobs over the budget tables; each public job takes
  ``(spark, source_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the incremental jobs.

Nothing runs at import time.
"""

__version__ = "0.1.0"
