"""Remote listings, delivered files, archives and delimited files."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.dates import as_date
from caudal.operators.inference import infer_columns, write_typed_records
from caudal.operators.latest import rows_at_latest
from caudal.sinks.files import write_binary_files
from caudal.sinks.partitions import read_if_present
from caudal.sources.archives import expand_archives, is_archive
from caudal.sources.delimited import field, parse_delimited, trimmed_number
from caudal.sources.listings import files_as_last_seen, listing_changes, relative_to, under
from caudal.storage import read_table, run_folder

# Fields of the spending files delivered by the budget system, with their types.
SPENDING_FILE_FIELDS = {
    "ANO_EJE": "int",
    "MES_EJE": "int",
    "SEC_EJEC": "bigint",
    "COD_UNICO": "bigint",
    "FUENTE_FINANC": "string",
    "META_NOMBRE": "string",
    "MONTO_PIM": "double",
    "MONTO_DEVENGADO": "double",
}


def file_freshness(
    spark: SparkSession, source_dir: str, year: int = 2024, as_of=_dt.date(2024, 6, 28)
) -> DataFrame:
    """Per yearly feed folder below /CONSULTA/: 1 when ``<year>.zip`` (exact case) was
    modified on ``as_of`` in any listing, else 0."""
    m = read_table(spark, source_dir, "file_manifest").where(F.col("path").startswith("/CONSULTA/"))
    feed = F.split(F.col("path"), "/", -1).getItem(2)
    hit = (
        ~F.col("is_dir")
        & (F.col("path") == F.concat(F.lit("/CONSULTA/"), feed, F.lit(f"/{year}.zip")))
        & (F.to_date("modified_at") == as_date(as_of))
    )
    return m.groupBy(feed.alias("FEED")).agg(
        F.max(F.when(hit, 1).otherwise(0)).cast("int").alias("FRESH")
    )


def missed_feed_days(
    spark: SparkSession,
    source_dir: str,
    start=_dt.date(2024, 6, 1),
    end=_dt.date(2024, 6, 28),
    root: str = "/REMOTO/Diaria",
) -> DataFrame:
    """Per weekday from ``start`` to ``end``: how many daily-feed files (distinct paths)
    were modified that day, and whether any arrived."""
    m = read_table(spark, source_dir, "file_manifest")
    day = F.to_date("modified_at")
    arrivals = (
        m.where(under("path", root) & ~F.col("is_dir") & day.between(as_date(start), as_date(end)))
        .select(day.alias("DIA"), "path")
        .distinct()
        .groupBy("DIA")
        .agg(F.count("*").alias("ARCHIVOS"))
    )
    days = (
        spark.range(1)
        .select(F.explode(F.sequence(as_date(start), as_date(end))).alias("DIA"))
        .where(F.weekday("DIA") < 5)
    )
    return days.join(arrivals, "DIA", "left").select(
        "DIA",
        F.date_format("DIA", "EEE").alias("DIA_SEMANA"),
        F.coalesce("ARCHIVOS", F.lit(0)).cast("bigint").alias("ARCHIVOS"),
        (F.coalesce("ARCHIVOS", F.lit(0)) > 0).alias("LLEGO"),
    )


def remote_tree_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Added, removed and modified paths of each listing against the one before it."""
    return listing_changes(read_table(spark, source_dir, "file_manifest"))


def recursive_file_scan(spark: SparkSession, source_dir: str, root: str = "/REMOTO/Diaria") -> DataFrame:
    """Every regular file below ``root`` at any depth, as last seen, with relative paths."""
    return files_as_last_seen(read_table(spark, source_dir, "file_manifest"), root)


def latest_deliveries(drops: DataFrame, root: str) -> DataFrame:
    """The latest delivery of each path below ``root``, with its path relative to it."""
    below = drops.where(under("path", root))
    latest = rows_at_latest(below, ["path"], "modified_at").dropDuplicates(["path"])
    return latest.select(
        relative_to("path", root).alias("RELATIVE_PATH"),
        F.col("modified_at").alias("MODIFIED_AT"),
        F.col("length").alias("LENGTH"),
        F.col("content").alias("CONTENT"),
    )


def daily_tree_ingest(
    spark: SparkSession, source_dir: str, root: str = "/landing/2024", folder: str | None = None
) -> DataFrame:
    """Copy the latest delivery of every file below ``root`` into a target folder at its
    relative path (written by executors, folders kept)."""
    folder = folder or run_folder(spark, "daily_tree_ingest")
    selected = latest_deliveries(read_table(spark, source_dir, "file_drops"), root)
    selected.write.parquet(f"{folder}/selected")
    chosen = spark.read.parquet(f"{folder}/selected")
    write_binary_files(chosen, f"{folder}/files").write.parquet(f"{folder}/written")
    return chosen


def archive_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of every delivered archive; unreadable archives give an error row."""
    return expand_archives(read_table(spark, source_dir, "file_drops")).drop("MEMBER_NO")


def _spending_typed_fields() -> list:
    out = []
    for n, t in SPENDING_FILE_FIELDS.items():
        out.append((field(n) if t == "string" else trimmed_number(field(n), t)).alias(n))
    return out


def load_archive_records(
    drops: DataFrame, raw_table_folder: str, quarantine_folder: str, ledger_folder: str,
    fields: Sequence[str] = tuple(SPENDING_FILE_FIELDS), member_suffix: str = "",
) -> None:
    """Append the CSV records of archives not yet processed to the raw text table, record
    unreadable archives in the quarantine, and add the processed archives to the ledger so
    that a rerun loads nothing twice.

    Archives are identified by (path, modification time): a path delivered again is new. Only
    members whose name ends in ``member_suffix``, ignoring case, are loaded. Rows carry their
    run, and the ledger, written last, names the run that loaded each archive. Rows of a run
    that failed before its ledger entry are never read (``loaded_archive_records``), so the
    next run can load those archives again. Every archive is opened and parsed once.
    """
    spark = drops.sparkSession
    candidates = drops.where(is_archive()).select("path", "modified_at", "content")
    done = read_if_present(spark, ledger_folder)
    if done is not None:
        candidates = candidates.join(done, ["path", "modified_at"], "left_anti")
    run = uuid.uuid4().hex
    staged = f"{ledger_folder}_staging/{run}"
    wanted = F.col("MEMBER").isNull() | F.endswith(F.lower("MEMBER"), F.lit(member_suffix.lower()))
    parse_delimited(
        expand_archives(candidates).where(wanted), "ARCHIVE_PATH", "ARCHIVE_MODIFIED", error_col="ERROR"
    ).write.parquet(staged)
    archive = [F.col("PATH").alias("ARCHIVE_PATH"), F.col("MODIFIED_AT").alias("ARCHIVE_MODIFIED"), "MEMBER"]
    records, of_run = spark.read.parquet(staged), F.lit(run).alias("RUN")
    good = records.where("ERROR IS NULL").select(*archive, "RECORD_NO", *[field(n).alias(n) for n in fields], of_run)
    good.write.mode("append").parquet(raw_table_folder)
    records.where("ERROR IS NOT NULL").select(*archive, "ERROR", of_run).write.mode("append").parquet(quarantine_folder)
    candidates.select("path", "modified_at").distinct().select("*", of_run).write.mode("append").parquet(ledger_folder)


def loaded_archive_records(spark: SparkSession, raw_table_folder: str, ledger_folder: str) -> DataFrame:
    """Records of the raw text table whose archive the ledger lists as loaded by their run."""
    ledger = spark.read.parquet(ledger_folder).toDF("ARCHIVE_PATH", "ARCHIVE_MODIFIED", "RUN")
    rows = spark.read.parquet(raw_table_folder)
    return rows.join(ledger, ledger.columns, "left_semi").drop("RUN")


def archive_raw_load(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Load the CSV members of all delivered archives into the raw text table (run twice:
    the second run finds every archive in the ledger and adds nothing)."""
    folder = folder or run_folder(spark, "archive_raw_load")
    drops = read_table(spark, source_dir, "file_drops")
    for _ in range(2):
        load_archive_records(drops, f"{folder}/raw", f"{folder}/quarantine", f"{folder}/ledger")
    return loaded_archive_records(spark, f"{folder}/raw", f"{folder}/ledger")


def delivered_csv_files(drops: DataFrame) -> DataFrame:
    return drops.where(F.lower(F.col("path")).endswith(".csv"))


def typed_spending_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("ERROR").isNull()).select(
        "PATH", "MODIFIED_AT", "MEMBER", "RECORD_NO", *_spending_typed_fields()
    )


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records of every delivered CSV file (each delivery counts)."""
    files = delivered_csv_files(read_table(spark, source_dir, "file_drops"))
    records = parse_delimited(files, "path", "modified_at", None, "content")
    return typed_spending_records(records).drop("MEMBER")


def csv_inferred_load(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Load every delivered CSV file with column types derived from all of its values. The
    records go to ``folder/tables``, one Parquet folder for each list of columns and types;
    unreadable files are listed in ``folder/rejected``. Returns each file's columns."""
    folder = folder or run_folder(spark, "csv_inferred_load")
    files = delivered_csv_files(read_table(spark, source_dir, "file_drops"))
    parse_delimited(files, "path", "modified_at", None, "content", with_header=True).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    parsed.where("ERROR IS NOT NULL").select("PATH", "MODIFIED_AT", "ERROR").write.parquet(f"{folder}/rejected")
    records = parsed.where("ERROR IS NULL").drop("ERROR", "MEMBER")
    infer_columns(records).write.parquet(f"{folder}/columns")
    columns = spark.read.parquet(f"{folder}/columns")
    write_typed_records(records.where("RECORD_NO > 0"), columns, folder)
    return columns


def operator_files_parse(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse delivered data files (plain CSV and CSV members of ZIP archives) into a Parquet
    folder of typed records; files that cannot be read and records whose field count
    differs from the header go to an error folder with the reason. Returns a summary per
    source file: records written and records or files rejected."""
    folder = folder or run_folder(spark, "operator_files_parse")
    drops = read_table(spark, source_dir, "file_drops")
    plain = delivered_csv_files(drops).select(
        F.col("path").alias("PATH"),
        F.col("modified_at").alias("MODIFIED_AT"),
        F.lit(None).cast("string").alias("MEMBER"),
        F.col("content").alias("CONTENT"),
        F.lit(None).cast("string").alias("ERROR"),
    )
    members = expand_archives(drops).select(
        F.col("ARCHIVE_PATH").alias("PATH"),
        F.col("ARCHIVE_MODIFIED").alias("MODIFIED_AT"),
        "MEMBER",
        "CONTENT",
        "ERROR",
    )
    sources = plain.unionByName(members)
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    records = parse_delimited(sources.where(F.col("ERROR").isNull()))
    shape_ok = F.size("FIELDS") == F.size("HEADER")
    parsed = records.where(F.col("ERROR").isNull())
    typed = typed_spending_records(parsed.where(shape_ok))
    typed.write.parquet(f"{folder}/parsed")
    errors = (
        sources.where(F.col("ERROR").isNotNull())
        .select("PATH", "MODIFIED_AT", "MEMBER", F.lit(None).cast("bigint").alias("RECORD_NO"), "ERROR")
        .unionByName(
            records.where(F.col("ERROR").isNotNull()).select(
                "PATH", "MODIFIED_AT", "MEMBER", "RECORD_NO", "ERROR"
            )
        )
        .unionByName(
            parsed.where(~shape_ok).select(
                "PATH",
                "MODIFIED_AT",
                "MEMBER",
                "RECORD_NO",
                F.format_string(
                    "record has %d fields, header has %d", F.size("FIELDS"), F.size("HEADER")
                ).alias("ERROR"),
            )
        )
    )
    errors.write.parquet(f"{folder}/errors")
    ok = spark.read.parquet(f"{folder}/parsed").groupBy("PATH", "MODIFIED_AT", "MEMBER").agg(
        F.count("*").alias("RECORDS")
    )
    bad = spark.read.parquet(f"{folder}/errors").groupBy("PATH", "MODIFIED_AT", "MEMBER").agg(
        F.count("*").alias("REJECTED"), F.first("ERROR").alias("FIRST_ERROR")
    )
    both = ok.unionByName(bad, allowMissingColumns=True)
    return both.groupBy("PATH", "MODIFIED_AT", "MEMBER").agg(  # MEMBER is NULL for plain files
        F.coalesce(F.sum("RECORDS"), F.lit(0)).alias("RECORDS"),
        F.coalesce(F.sum("REJECTED"), F.lit(0)).alias("REJECTED"),
        F.max("FIRST_ERROR").alias("FIRST_ERROR"),
    )


def feed_file_versions(spark: SparkSession, source_dir: str, root: str = "/CONSULTA") -> DataFrame:
    """Per file below ``root`` (the yearly feed archives): in how many listings it appeared,
    how many versions (distinct modification times) were seen, its first and last
    modification time and the day of the latest listing that showed it."""
    m = read_table(spark, source_dir, "file_manifest").where(under("path", root) & ~F.col("is_dir"))
    return m.groupBy(F.col("path").alias("PATH")).agg(
        F.count_distinct("listed_at").alias("LISTINGS"),
        F.count_distinct("modified_at").alias("VERSIONS"),
        F.min("modified_at").alias("FIRST_MODIFIED"),
        F.max("modified_at").alias("LAST_MODIFIED"),
        F.to_date(F.max("listed_at")).alias("LAST_SEEN"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
FILE_FRESHNESS_SQL = """
SELECT split_part(path, '/', 3) AS FEED,
       CAST(max(CASE WHEN NOT is_dir AND path = '/CONSULTA/' || split_part(path, '/', 3) || '/2024.zip'
                      AND CAST(modified_at AS DATE) = DATE '2024-06-28' THEN 1 ELSE 0 END) AS INTEGER) AS FRESH
FROM file_manifest WHERE starts_with(path, '/CONSULTA/') GROUP BY 1
"""

MISSED_FEED_DAYS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS DIA FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-29', INTERVAL 1 DAY) t(x)
           WHERE isodow(x) <= 5),
a AS (SELECT CAST(modified_at AS DATE) AS DIA, count(DISTINCT path) AS n FROM file_manifest
      WHERE starts_with(path, '/REMOTO/Diaria/') AND NOT is_dir GROUP BY 1)
SELECT d.DIA, strftime(d.DIA, '%a') AS DIA_SEMANA, COALESCE(a.n, 0) AS ARCHIVOS, COALESCE(a.n, 0) > 0 AS LLEGO
FROM d LEFT JOIN a USING (DIA)
"""

REMOTE_TREE_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT listed_at, path, modified_at, length FROM file_manifest),
l AS (SELECT listed_at, lag(listed_at) OVER (ORDER BY listed_at) AS prev FROM (SELECT DISTINCT listed_at FROM e)),
cur AS (SELECT e.* FROM e JOIN l USING (listed_at) WHERE l.prev IS NOT NULL),
prv AS (SELECT l.listed_at AS L, e.path, e.modified_at, e.length FROM l JOIN e ON e.listed_at = l.prev)
SELECT COALESCE(c.listed_at, p.L) AS LISTED_AT, COALESCE(c.path, p.path) AS PATH,
       CASE WHEN p.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'removed' ELSE 'modified' END AS CHANGE,
       COALESCE(c.modified_at, p.modified_at) AS MODIFIED_AT
FROM cur c FULL OUTER JOIN prv p ON c.listed_at = p.L AND c.path = p.path
WHERE p.path IS NULL OR c.path IS NULL OR c.modified_at <> p.modified_at OR c.length <> p.length
"""

RECURSIVE_FILE_SCAN_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC) AS rn
           FROM file_manifest WHERE starts_with(path, '/REMOTO/Diaria/'))
SELECT path AS PATH, substr(path, 16) AS RELATIVE_PATH, name AS NAME, length AS LENGTH, modified_at AS MODIFIED_AT
FROM r WHERE rn = 1 AND NOT is_dir
"""

DAILY_TREE_INGEST_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn
           FROM file_drops WHERE starts_with(path, '/landing/2024/'))
SELECT substr(path, 15) AS RELATIVE_PATH, modified_at AS MODIFIED_AT, length AS LENGTH, content AS CONTENT
FROM r WHERE rn = 1
"""

FEED_FILE_VERSIONS_SQL = """
SELECT path AS PATH, count(DISTINCT listed_at) AS LISTINGS, count(DISTINCT modified_at) AS VERSIONS,
       min(modified_at) AS FIRST_MODIFIED, max(modified_at) AS LAST_MODIFIED,
       CAST(max(listed_at) AS DATE) AS LAST_SEEN
FROM file_manifest WHERE starts_with(path, '/CONSULTA/') AND NOT is_dir GROUP BY path
"""
