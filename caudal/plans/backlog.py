"""How many budget transmissions wait for processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.storage import read_table


def transmission_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day on which a transmission was generated or started: how many were, the
    greatest number waiting at one moment, the first such moment, and how many generated so far
    never started and are still pending.

    A transmission waits from its generation until its processing starts. Arrivals and
    departures are summed per moment. Running sums stay within an hour; one row per hour carries
    the number waiting from hour to hour, so no task holds the whole log.
    """
    log = read_table(spark, source_dir, "transmission_log").distinct().where("dt_generacion_fecha IS NOT NULL")
    generated, started = F.col("dt_generacion_fecha"), F.col("dt_proceso_inicio")
    waits = F.when(started > generated, 1).otherwise(0)
    pending = started.isNull() & (F.upper(F.btrim("s_estado", F.lit(" \t\r\n"))) == "PENDIENTE")
    never = F.when(pending, 1).otherwise(0)

    def event(at, step, new, begun, left):
        return F.struct(
            at.cast("timestamp_ntz").alias("MOMENTO"), step.alias("step"), F.lit(new).alias("new"),
            F.lit(begun).alias("begun"), left.alias("left"),
        )

    none = F.lit(0)
    events = F.array(
        event(generated, waits, 1, 0, never),
        event(started, -waits, 0, 1, none),
        # Each day is also looked at from midnight on, before anything happens.
        event(F.to_date(generated), none, 0, 0, none),
        event(F.to_date(started), none, 0, 0, none),
    )
    moments = (
        log.select(F.inline(events))
        .where("MOMENTO IS NOT NULL")
        .groupBy("MOMENTO")
        .agg(*[F.sum(c).alias(c) for c in ("step", "new", "begun", "left")])
        .select("*", F.to_date("MOMENTO").alias("DIA"), F.hour("MOMENTO").alias("HORA"))
    )
    within = Window.partitionBy("DIA", "HORA").orderBy("MOMENTO").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        moments.withColumn("level", F.sum("step").over(within))
        .groupBy("DIA", "HORA")
        .agg(
            *[F.sum(c).alias(c) for c in ("step", "new", "begun", "left")],
            F.min(F.struct((-F.col("level")).alias("low"), "MOMENTO")).alias("peak"),
        )
    )
    before = Window.orderBy("DIA", "HORA").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("step").over(before), F.lit(0))
    days = (
        hours.select("DIA", "new", "begun", "left", (F.col("peak.low") - carried).alias("low"), "peak.MOMENTO")
        .groupBy("DIA")
        .agg(*[F.sum(c).alias(c) for c in ("new", "begun", "left")], F.min(F.struct("low", "MOMENTO")).alias("peak"))
    )
    until = Window.orderBy("DIA").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "DIA", F.col("new").alias("GENERADAS"), F.col("begun").alias("INICIADAS"), (-F.col("peak.low")).alias("MAX_ESPERA"),
        "peak.MOMENTO", F.sum("left").over(until).alias("PENDIENTES"),
    )


# Reference SQL (DuckDB dialect): counts those waiting anew at every moment.
TRANSMISSION_BACKLOG_SQL = """
WITH t AS (SELECT *, dt_generacion_fecha AS g, dt_proceso_inicio AS s
           FROM (SELECT DISTINCT * FROM transmission_log) WHERE dt_generacion_fecha IS NOT NULL),
e AS (SELECT g AS m FROM t UNION SELECT s FROM t WHERE s IS NOT NULL),
moments AS (SELECT m FROM e UNION SELECT CAST(CAST(m AS DATE) AS TIMESTAMP) FROM e),
levels AS (SELECT m, CAST(m AS DATE) AS DIA, count(g) AS n
           FROM moments LEFT JOIN t ON t.g <= m AND t.s > m GROUP BY m)
SELECT DIA, (SELECT count(*) FROM t WHERE CAST(g AS DATE) = DIA) AS GENERADAS,
       (SELECT count(*) FROM t WHERE CAST(s AS DATE) = DIA) AS INICIADAS, n AS MAX_ESPERA, m AS MOMENTO,
       (SELECT count(*) FROM t WHERE CAST(g AS DATE) <= DIA AND s IS NULL
          AND upper(trim(s_estado, E' \\t\\r\\n')) = 'PENDIENTE') AS PENDIENTES
FROM levels QUALIFY row_number() OVER (PARTITION BY DIA ORDER BY n DESC, m) = 1
"""
