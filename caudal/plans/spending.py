"""Daily spending feed: current records, execution summaries, validation, loads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.operators.latest import SPENDING_RECORD_KEY, current_spending_records
from caudal.operators.profiling import profile_types
from caudal.sinks.partitions import read_if_present, write_partitions
from caudal.sinks.tables import replace_table
from caudal.storage import read_table, run_folder

SPENDING_COLUMNS = [
    "ANO_EJE", "MES_EJE", "SEC_EJEC", "SEC_FUNC", "COD_UNICO", "FUENTE_FINANC",
    "ID_CLASIFICADOR", "GENERICA", "ESPECIFICA_DET", "META_NOMBRE", "MONTO_PIA", "MONTO_PIM",
    "MONTO_CERTIFICADO", "MONTO_DEVENGADO", "MONTO_GIRADO", "FECHA_CARGA", "ARCHIVO",
]


def _spending(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_spending")


def _units(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "exec_units")


def _sum0(c: str, alias: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(alias)


def project_cost_overrun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved cost of each registered project against its accrued spending."""
    projects = read_table(spark, source_dir, "investment_projects")
    approved = projects.where(F.col("COD_UNICO").isNotNull()).groupBy("COD_UNICO").agg(
        F.max("MONTO_VIABLE").alias("MONTO_VIABLE")
    )
    spent = (
        current_spending_records(_spending(spark, source_dir))
        .where(F.col("COD_UNICO").isNotNull())
        .groupBy("COD_UNICO")
        .agg(F.sum("MONTO_DEVENGADO").alias("DEVENGADO"))
    )
    j = approved.join(spent, "COD_UNICO", "left")
    dev = F.coalesce(F.col("DEVENGADO"), F.lit(0.0))
    mv = F.col("MONTO_VIABLE")
    return j.select(
        "COD_UNICO",
        "MONTO_VIABLE",
        dev.alias("DEVENGADO"),
        F.when(mv.isNotNull() & (mv != 0), dev / mv).alias("RATIO"),
        F.when(mv.isNotNull(), dev > mv).alias("OVERRUN"),
    )


def unit_activity_overview(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """One row per catalog unit: projects in the execution history, transmissions of
    ``year``, latest generation time and accrued spending of ``year``."""
    units = read_table(spark, source_dir, "exec_units").select("SEC_EJEC", "NOMBRE_EJECUTORA")
    projects = (
        read_table(spark, source_dir, "execution_history")
        .select("SEC_EJEC", "COD_UNICO")
        .distinct()
        .groupBy("SEC_EJEC")
        .agg(F.count("COD_UNICO").alias("PROYECTOS"))
    )
    log = read_table(spark, source_dir, "transmission_log").where(F.col("i_sec_ejec").isNotNull())
    sent = (
        log.where(F.col("i_trans_anno") == year)
        .distinct()
        .groupBy(F.col("i_sec_ejec").alias("SEC_EJEC"))
        .agg(F.count("*").alias("TRANSMISIONES"))
    )
    latest = log.groupBy(F.col("i_sec_ejec").alias("SEC_EJEC")).agg(
        F.max("dt_generacion_fecha").alias("ULTIMA_GENERACION")
    )
    spent = (
        current_spending_records(_spending(spark, source_dir).where(F.col("ANO_EJE") == year))
        .groupBy("SEC_EJEC")
        .agg(F.sum("MONTO_DEVENGADO").alias("DEV"))
    )
    j = (
        units.join(projects, "SEC_EJEC", "left")
        .join(sent, "SEC_EJEC", "left")
        .join(latest, "SEC_EJEC", "left")
        .join(spent, "SEC_EJEC", "left")
    )
    return j.select(
        "SEC_EJEC",
        "NOMBRE_EJECUTORA",
        F.coalesce("PROYECTOS", F.lit(0)).cast("bigint").alias("PROYECTOS"),
        F.coalesce("TRANSMISIONES", F.lit(0)).cast("bigint").alias("TRANSMISIONES_2024"),
        "ULTIMA_GENERACION",
        F.coalesce("DEV", F.lit(0.0)).alias("DEVENGADO_2024"),
    )


def unit_execution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modified budget, accrued spending and their ratio per year and unit."""
    cur = current_spending_records(_spending(spark, source_dir))
    agg = cur.groupBy("ANO_EJE", "SEC_EJEC").agg(
        _sum0("MONTO_PIM", "PIM"), _sum0("MONTO_DEVENGADO", "DEVENGADO")
    )
    names = _units(spark, source_dir).select("SEC_EJEC", "NOMBRE_EJECUTORA")
    return agg.join(names, "SEC_EJEC", "left").select(
        "ANO_EJE",
        "SEC_EJEC",
        "NOMBRE_EJECUTORA",
        "PIM",
        "DEVENGADO",
        F.when(F.col("PIM") != 0, F.col("DEVENGADO") / F.col("PIM")).alias("AVANCE"),
    )


def cumulative_monthly_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and year-to-date accrued spending per unit (the running window holds at most
    twelve monthly rows)."""
    cur = current_spending_records(_spending(spark, source_dir))
    monthly = cur.groupBy("ANO_EJE", "SEC_EJEC", "MES_EJE").agg(
        _sum0("MONTO_DEVENGADO", "DEVENGADO_MES")
    )
    w = (
        Window.partitionBy("ANO_EJE", "SEC_EJEC")
        .orderBy("MES_EJE")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.withColumn("DEVENGADO_ACUM", F.sum("DEVENGADO_MES").over(w))


def top_spending_units(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` units by accrued spending in each year and region, ties kept."""
    cur = current_spending_records(_spending(spark, source_dir))
    units = _units(spark, source_dir).select("SEC_EJEC", "DEPARTAMENTO")
    per_unit = (
        cur.groupBy("ANO_EJE", "SEC_EJEC")
        .agg(_sum0("MONTO_DEVENGADO", "DEVENGADO"))
        .join(units, "SEC_EJEC")
    )
    w = Window.partitionBy("ANO_EJE", "DEPARTAMENTO").orderBy(F.col("DEVENGADO").desc())
    return (
        per_unit.withColumn("RANK", F.rank().over(w))
        .where(F.col("RANK") <= top)
        .select("ANO_EJE", "DEPARTAMENTO", "SEC_EJEC", "DEVENGADO", "RANK")
    )


def spending_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per year, spending group and classifier, with subtotals per group and year
    and a grand total. The finest level is aggregated first; the rollup then runs over
    that small result."""
    cur = current_spending_records(_spending(spark, source_dir))
    amounts = {
        "MONTO_PIM": "PIM",
        "MONTO_CERTIFICADO": "CERTIFICADO",
        "MONTO_DEVENGADO": "DEVENGADO",
        "MONTO_GIRADO": "GIRADO",
    }
    fine = cur.groupBy("ANO_EJE", "GENERICA", "ID_CLASIFICADOR").agg(
        *[F.sum(c).alias(a) for c, a in amounts.items()]
    )
    rolled = fine.rollup("ANO_EJE", "GENERICA", "ID_CLASIFICADOR").agg(
        F.grouping_id().alias("gid"), *[_sum0(a, a) for a in amounts.values()]
    )
    level = (
        F.when(F.col("gid") == 0, "clasificador")
        .when(F.col("gid") == 1, "generica")
        .when(F.col("gid") == 3, "anio")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("NIVEL"), "ANO_EJE", "GENERICA", "ID_CLASIFICADOR", *amounts.values()
    )


def spending_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of accrued amounts per spending group
    (rank error at most 0.01% of the group)."""
    s = _spending(spark, source_dir).where(F.col("MONTO_DEVENGADO").isNotNull())
    q = s.groupBy("GENERICA").agg(
        F.count("*").alias("N"),
        F.percentile_approx("MONTO_DEVENGADO", [0.25, 0.5, 0.75, 0.95], 10_000).alias("p"),
    )
    return q.select(
        "GENERICA", "N", *[F.col("p")[i].alias(n) for i, n in enumerate(["P25", "P50", "P75", "P95"])]
    )


def approx_projects_per_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count and approximate distinct projects per unit (HyperLogLog++, 1% rsd)."""
    s = _spending(spark, source_dir)
    return s.groupBy("SEC_EJEC").agg(
        F.count("*").alias("FILAS"),
        F.approx_count_distinct("COD_UNICO", 0.01).alias("PROYECTOS_APROX"),
    )


def validate_spending(spending: DataFrame, units: DataFrame) -> DataFrame:
    """Every row with VALIDO and MOTIVOS (codes of the broken rules, in rule order)."""
    known = units.select(F.col("SEC_EJEC").alias("__unit")).distinct()
    j = spending.join(known, spending["SEC_EJEC"] == known["__unit"], "left")
    rules = [
        ("mes", ~F.col("MES_EJE").between(1, 12) | F.col("MES_EJE").isNull()),
        ("unidad", F.col("__unit").isNull()),
        ("pim", F.col("MONTO_PIM").isNull() | (F.col("MONTO_PIM") < 0)),
        ("devengado", F.col("MONTO_DEVENGADO").isNull()),
        ("meta", F.col("META_NOMBRE").isNull() | (F.btrim(F.col("META_NOMBRE"), F.lit(" ")) == "")),
        ("exceso", F.coalesce(F.col("MONTO_DEVENGADO") > F.col("MONTO_CERTIFICADO"), F.lit(False))),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(code)) for code, cond in rules])
    return j.select(
        *SPENDING_COLUMNS,
        (reasons == "").alias("VALIDO"),
        F.when(reasons != "", reasons).alias("MOTIVOS"),
    )


def spending_row_validation(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate every spending row. One pass writes the rows partitioned by VALIDO: the
    ``VALIDO=true`` folder is the clean table, ``VALIDO=false`` the quarantine with reasons."""
    folder = folder or run_folder(spark, "spending_row_validation")
    checked = validate_spending(_spending(spark, source_dir), _units(spark, source_dir))
    checked.write.partitionBy("VALIDO").parquet(f"{folder}/validated")
    back = spark.read.parquet(f"{folder}/validated")
    return back.select(*SPENDING_COLUMNS, F.col("VALIDO").cast("boolean"), "MOTIVOS")


def spending_partitioned_write(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the whole feed partitioned by year and month; rows per partition written."""
    folder = folder or run_folder(spark, "spending_partitioned_write")
    s = _spending(spark, source_dir)
    write_partitions(s, f"{folder}/gasto", ["ANO_EJE", "MES_EJE"])
    written = spark.read.parquet(f"{folder}/gasto")
    present = s.select("ANO_EJE", "MES_EJE").distinct()
    return (
        written.groupBy("ANO_EJE", "MES_EJE")
        .agg(F.count("*").alias("ROWS"))
        .join(present, ["ANO_EJE", "MES_EJE"], "left_semi")
    )


def merge_current_records(spark: SparkSession, target_folder: str, batch: DataFrame, staging: str) -> None:
    """Merge ``batch`` into the current-records folder (partitioned by year and month).

    Only the months present in the batch are read and rewritten: their current rows plus
    the batch are reduced to the latest load of each record (repeats collapsed), staged,
    and then replace those partitions. A record's months never change, so partitions are
    independent. Merging the same batch again leaves the target unchanged.
    """
    batch = batch.select(*SPENDING_COLUMNS)
    months = batch.select("ANO_EJE", "MES_EJE").distinct()
    existing = read_if_present(spark, target_folder)
    if existing is not None:
        existing = existing.select(*SPENDING_COLUMNS)
        combined = existing.join(months, ["ANO_EJE", "MES_EJE"], "left_semi").unionByName(batch)
    else:
        combined = batch
    current_spending_records(combined).write.parquet(staging)
    write_partitions(spark.read.parquet(staging), target_folder, ["ANO_EJE", "MES_EJE"])


def spending_upsert(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the whole spending feed into an empty current-records table."""
    folder = folder or run_folder(spark, "spending_upsert")
    merge_current_records(
        spark, f"{folder}/vigente", _spending(spark, source_dir), f"{folder}/staging/1"
    )
    return spark.read.parquet(f"{folder}/vigente").select(*SPENDING_COLUMNS)


def feed_file_version(manifest: DataFrame, year: int, as_of=None):
    """From a remote listing: (path, modified_at) of the latest version of the yearly feed
    file ``<year>.zip`` modified on ``as_of`` (default: its latest modification), or None."""
    name = f"{year}.zip"
    files = manifest.where(~F.col("is_dir") & (F.col("name") == name))
    if as_of is not None:
        files = files.where(F.to_date("modified_at") == F.lit(as_of))
    row = files.agg(F.max(F.struct("modified_at", "path")).alias("m")).first()
    return None if row.m is None else (row.m.path, row.m.modified_at)


def feed_arrival(spending: DataFrame, year: int, as_of=None):
    """From the feed itself: (file name, latest load time) of the rows of ``year`` loaded
    from ``<year>.zip`` (any case), on ``as_of`` when given; None when nothing arrived."""
    rows = spending.where(
        (F.col("ANO_EJE") == year) & (F.lower(F.col("ARCHIVO")) == f"{year}.zip")
    )
    if as_of is not None:
        rows = rows.where(F.to_date("FECHA_CARGA") == F.lit(as_of))
    latest = rows.agg(F.max("FECHA_CARGA").alias("m")).first().m
    return None if latest is None else (f"{year}.zip", latest)


def spending_feed_load(
    spark: SparkSession,
    source_dir: str,
    year: int = 2024,
    as_of=None,
    table: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load one budget year of the feed into its own table once the year's feed file has
    arrived (rows loaded from ``<year>.zip``, on ``as_of`` when given): types and widths
    derived from the data, table dropped and recreated, statistics gathered, and the feed
    file version recorded so that it is not loaded again."""
    folder = folder or run_folder(spark, "spending_feed_load")
    table = table or f"gasto_diario_{year}"
    spending = _spending(spark, source_dir)
    version = feed_arrival(spending, year, as_of)
    if version is None:
        raise RuntimeError(f"the feed file {year}.zip has not arrived")
    ledger = f"{folder}/processed"
    processed = read_if_present(spark, ledger)
    seen = 0
    if processed is not None:
        seen = processed.where(
            (F.col("path") == version[0]) & (F.col("modified_at") == F.lit(version[1]))
        ).count()
    if not seen or not spark.catalog.tableExists(table):
        rows = spending.where(F.col("ANO_EJE") == year)
        types = {
            r.COLUMN_NAME: r.SQL_TYPE
            for r in profile_types(rows, table).select("COLUMN_NAME", "SQL_TYPE").collect()
        }
        replace_table(rows, table, f"{folder}/table", types, check_widths=False)
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
        spark.createDataFrame([version], "path string, modified_at timestamp_ntz").write.mode(
            "append"
        ).parquet(ledger)
    loaded = spark.table(table)
    return loaded.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spending.schema.fields]
    )


def spending_reload_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per budget year and month: rows, distinct records, records loaded more than once
    (several load times) and exact repeated rows, to size deduplication and reloads."""
    s = _spending(spark, source_dir)
    key = list(SPENDING_RECORD_KEY)
    per_record = (
        s.select(*key, "FECHA_CARGA").distinct()
        .groupBy(*key).agg(F.count("*").alias("loads"))
        .groupBy("ANO_EJE", "MES_EJE")
        .agg(F.count("*").alias("REGISTROS"), F.count_if(F.col("loads") > 1).alias("RECARGADOS"))
    )
    per_row = (
        s.groupBy(*s.columns).agg(F.count("*").alias("n"))
        .groupBy("ANO_EJE", "MES_EJE")
        .agg(F.sum("n").cast("bigint").alias("FILAS"), (F.sum("n") - F.count("*")).cast("bigint").alias("REPETIDAS"))
    )
    return per_row.join(per_record, ["ANO_EJE", "MES_EJE"]).select(
        "ANO_EJE", "MES_EJE", "FILAS", "REGISTROS", "RECARGADOS", "REPETIDAS"
    )


def spending_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each reload changed a record's accrued amount: one row per load after the
    record's first, with the load before it and both amounts.

    Repeated rows count once. A record has few rows, so rows are dealt by record once, and
    that shuffle serves the distinct rows, the sums per load and the order of the loads.
    """
    key = list(SPENDING_RECORD_KEY)
    loads = (
        _spending(spark, source_dir).repartition(*key).distinct()
        .groupBy(*key, "FECHA_CARGA").agg(F.sum("MONTO_DEVENGADO").alias("DEVENGADO"))
    )
    in_order = Window.partitionBy(*key).orderBy("FECHA_CARGA")
    return loads.select(
        *key,
        "FECHA_CARGA",
        F.lag("FECHA_CARGA").over(in_order).alias("CARGA_ANTERIOR"),
        F.lag("DEVENGADO").over(in_order).alias("DEVENGADO_ANTERIOR"),
        "DEVENGADO",
        (F.row_number().over(in_order) - 1).cast("bigint").alias("REVISION"),
    ).where("REVISION > 0")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
CURRENT_SPENDING_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_spending),
m AS (SELECT ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC, max(FECHA_CARGA) AS mx
      FROM daily_spending GROUP BY ALL)
SELECT d.* FROM d JOIN m USING (ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC)
WHERE d.FECHA_CARGA = m.mx
"""

PROJECT_COST_OVERRUN_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
a AS (SELECT COD_UNICO, max(MONTO_VIABLE) AS MONTO_VIABLE FROM investment_projects
      WHERE COD_UNICO IS NOT NULL GROUP BY COD_UNICO),
s AS (SELECT COD_UNICO, sum(MONTO_DEVENGADO) AS dev FROM cur GROUP BY COD_UNICO)
SELECT a.COD_UNICO, a.MONTO_VIABLE, COALESCE(s.dev, 0.0) AS DEVENGADO,
       CASE WHEN a.MONTO_VIABLE <> 0 THEN COALESCE(s.dev, 0.0) / a.MONTO_VIABLE END AS RATIO,
       CASE WHEN a.MONTO_VIABLE IS NOT NULL THEN COALESCE(s.dev, 0.0) > a.MONTO_VIABLE END AS OVERRUN
FROM a LEFT JOIN s USING (COD_UNICO)
"""

UNIT_ACTIVITY_OVERVIEW_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL})
SELECT u.SEC_EJEC, u.NOMBRE_EJECUTORA,
  (SELECT count(DISTINCT h.COD_UNICO) FROM execution_history h WHERE h.SEC_EJEC = u.SEC_EJEC) AS PROYECTOS,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM transmission_log) t
   WHERE t.i_sec_ejec = u.SEC_EJEC AND t.i_trans_anno = 2024) AS TRANSMISIONES_2024,
  (SELECT max(t.dt_generacion_fecha) FROM transmission_log t WHERE t.i_sec_ejec = u.SEC_EJEC) AS ULTIMA_GENERACION,
  COALESCE((SELECT sum(c.MONTO_DEVENGADO) FROM cur c WHERE c.SEC_EJEC = u.SEC_EJEC AND c.ANO_EJE = 2024), 0.0)
    AS DEVENGADO_2024
FROM exec_units u
"""

UNIT_EXECUTION_RATE_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
a AS (SELECT ANO_EJE, SEC_EJEC, COALESCE(sum(MONTO_PIM), 0.0) AS PIM,
             COALESCE(sum(MONTO_DEVENGADO), 0.0) AS DEVENGADO FROM cur GROUP BY ALL)
SELECT a.ANO_EJE, a.SEC_EJEC, u.NOMBRE_EJECUTORA, a.PIM, a.DEVENGADO,
       CASE WHEN a.PIM <> 0 THEN a.DEVENGADO / a.PIM END AS AVANCE
FROM a LEFT JOIN exec_units u USING (SEC_EJEC)
"""

CUMULATIVE_MONTHLY_SPENDING_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
m AS (SELECT ANO_EJE, SEC_EJEC, MES_EJE, COALESCE(sum(MONTO_DEVENGADO), 0.0) AS DEVENGADO_MES
      FROM cur GROUP BY ALL)
SELECT *, sum(DEVENGADO_MES) OVER (PARTITION BY ANO_EJE, SEC_EJEC ORDER BY MES_EJE) AS DEVENGADO_ACUM FROM m
"""

TOP_SPENDING_UNITS_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
a AS (SELECT c.ANO_EJE, u.DEPARTAMENTO, c.SEC_EJEC, COALESCE(sum(c.MONTO_DEVENGADO), 0.0) AS DEVENGADO
      FROM cur c JOIN exec_units u USING (SEC_EJEC) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY ANO_EJE, DEPARTAMENTO ORDER BY DEVENGADO DESC) AS INTEGER) AS RANK FROM a)
SELECT * FROM r WHERE RANK <= 10
"""

SPENDING_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL})
SELECT CASE grouping(ANO_EJE, GENERICA, ID_CLASIFICADOR) WHEN 0 THEN 'clasificador' WHEN 1 THEN 'generica'
            WHEN 3 THEN 'anio' ELSE 'total' END AS NIVEL,
       ANO_EJE, GENERICA, ID_CLASIFICADOR,
       COALESCE(sum(MONTO_PIM), 0.0) AS PIM, COALESCE(sum(MONTO_CERTIFICADO), 0.0) AS CERTIFICADO,
       COALESCE(sum(MONTO_DEVENGADO), 0.0) AS DEVENGADO, COALESCE(sum(MONTO_GIRADO), 0.0) AS GIRADO
FROM cur GROUP BY ROLLUP (ANO_EJE, GENERICA, ID_CLASIFICADOR)
"""

SPENDING_ROW_VALIDATION_SQL = """
WITH v AS (
  SELECT s.*, concat_ws(',',
     CASE WHEN s.MES_EJE IS NULL OR s.MES_EJE NOT BETWEEN 1 AND 12 THEN 'mes' END,
     CASE WHEN u.SEC_EJEC IS NULL THEN 'unidad' END,
     CASE WHEN s.MONTO_PIM IS NULL OR s.MONTO_PIM < 0 THEN 'pim' END,
     CASE WHEN s.MONTO_DEVENGADO IS NULL THEN 'devengado' END,
     CASE WHEN s.META_NOMBRE IS NULL OR trim(s.META_NOMBRE, ' ') = '' THEN 'meta' END,
     CASE WHEN s.MONTO_DEVENGADO > s.MONTO_CERTIFICADO THEN 'exceso' END) AS m
  FROM daily_spending s LEFT JOIN (SELECT DISTINCT SEC_EJEC FROM exec_units) u ON s.SEC_EJEC = u.SEC_EJEC)
SELECT * EXCLUDE (m), m = '' AS VALIDO, CASE WHEN m <> '' THEN m END AS MOTIVOS FROM v
"""

SPENDING_PARTITION_COUNTS_SQL = """
SELECT ANO_EJE, MES_EJE, count(*) AS ROWS FROM daily_spending GROUP BY ALL
"""

SPENDING_UPSERT_SQL = CURRENT_SPENDING_SQL

SPENDING_YEAR_SQL = "SELECT * FROM daily_spending WHERE ANO_EJE = 2024"

APPROX_PROJECTS_FILAS_SQL = "SELECT SEC_EJEC, count(*) AS FILAS FROM daily_spending GROUP BY SEC_EJEC"

SPENDING_RELOAD_SUMMARY_SQL = """
WITH r AS (SELECT ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC,
                  count(DISTINCT FECHA_CARGA) AS loads FROM daily_spending GROUP BY ALL),
a AS (SELECT ANO_EJE, MES_EJE, count(*) AS REGISTROS, count(*) FILTER (WHERE loads > 1) AS RECARGADOS
      FROM r GROUP BY ALL),
b AS (SELECT ANO_EJE, MES_EJE, count(*) AS FILAS FROM daily_spending GROUP BY ALL),
c AS (SELECT ANO_EJE, MES_EJE, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM daily_spending) GROUP BY ALL)
SELECT b.ANO_EJE, b.MES_EJE, b.FILAS, a.REGISTROS, a.RECARGADOS, b.FILAS - c.distinct_rows AS REPETIDAS
FROM b JOIN a USING (ANO_EJE, MES_EJE) JOIN c USING (ANO_EJE, MES_EJE)
"""

SPENDING_REVISIONS_SQL = """
WITH l AS (SELECT ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC, FECHA_CARGA,
                  sum(MONTO_DEVENGADO) AS DEVENGADO FROM (SELECT DISTINCT * FROM daily_spending) GROUP BY ALL),
o AS (SELECT *, lag(FECHA_CARGA) OVER w AS CARGA_ANTERIOR, lag(DEVENGADO) OVER w AS DEVENGADO_ANTERIOR,
             row_number() OVER w - 1 AS REVISION FROM l
      WINDOW w AS (PARTITION BY ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC ORDER BY FECHA_CARGA))
SELECT ANO_EJE, MES_EJE, SEC_EJEC, SEC_FUNC, ID_CLASIFICADOR, FUENTE_FINANC, FECHA_CARGA, CARGA_ANTERIOR,
       DEVENGADO_ANTERIOR, DEVENGADO, REVISION FROM o WHERE REVISION > 0
"""
