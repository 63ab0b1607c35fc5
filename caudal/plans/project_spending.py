"""Spending of investment projects: who was responsible for it, and where it has stopped."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caudal.functions.dates import transaction_date
from caudal.functions.text import normalized_name
from caudal.operators.latest import current_spending_records
from caudal.plans.spending import CURRENT_SPENDING_SQL
from caudal.storage import read_table


def _month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that differences count months; NULL for no calendar month."""
    return F.when(month.between(1, 12), year * 12 + month - 1)


def responsible_units(history: DataFrame) -> DataFrame:
    """The unit responsible for each project at the end of each month in which its history
    changed: COD_UNICO, MES, UNIDAD. Of several units on the month's last date, the first name
    in code point order counts."""
    at = transaction_date(F.col("FEC_MODI"), F.col("FEC_VERSION"))
    changes = (
        history.select("COD_UNICO", "UNIDAD_UEI", at.alias("FECHA"))
        .where("UNIDAD_UEI IS NOT NULL AND FECHA IS NOT NULL")
        .distinct()
    )
    names = changes.select("UNIDAD_UEI").distinct().withColumn("UNIDAD", normalized_name(F.col("UNIDAD_UEI")))
    per_date = changes.join(names, "UNIDAD_UEI").groupBy("COD_UNICO", "FECHA").agg(F.min("UNIDAD").alias("UNIDAD"))
    month = _month_number(F.year("FECHA"), F.month("FECHA"))
    return per_date.groupBy("COD_UNICO", month.alias("MES")).agg(F.max_by("UNIDAD", "FECHA").alias("UNIDAD"))


def spending_by_responsible_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued project spending per year and the unit that was responsible for the project at
    the end of the month; UNIDAD is NULL where the history names none.

    Spending and history are reduced to one row per project and month before they meet, so a
    project's window never holds more than its calendar months.
    """
    spent = (
        current_spending_records(read_table(spark, source_dir, "daily_spending"))
        .where(F.col("COD_UNICO").isNotNull())
        .groupBy("COD_UNICO", "ANO_EJE", _month_number(F.col("ANO_EJE"), F.col("MES_EJE")).alias("MES"))
        .agg(F.sum("MONTO_DEVENGADO").alias("DEVENGADO"))
    )
    units = responsible_units(read_table(spark, source_dir, "execution_history"))
    # Rows without a calendar month sort before all history, where nobody is responsible.
    so_far = Window.partitionBy("COD_UNICO").orderBy(F.col("MES").asc_nulls_first())
    months = spent.unionByName(units, allowMissingColumns=True).withColumn(
        "UNIDAD", F.last("UNIDAD", ignorenulls=True).over(so_far)
    )
    per_project = months.where(F.col("ANO_EJE").isNotNull()).groupBy("ANO_EJE", "UNIDAD", "COD_UNICO").agg(
        F.sum("DEVENGADO").alias("DEVENGADO")
    )
    return per_project.groupBy("ANO_EJE", "UNIDAD").agg(
        F.count(F.lit(1)).alias("PROYECTOS"), F.coalesce(F.sum("DEVENGADO"), F.lit(0.0)).alias("DEVENGADO")
    )


def stalled_projects(
    spark: SparkSession, source_dir: str, as_of: _dt.date = _dt.date(2024, 6, 1), months: int = 3
) -> DataFrame:
    """Active projects whose last month with positive spending lies at least ``months`` before
    the month of ``as_of`` and that have not used up their approved cost (or have none)."""
    now = as_of.year * 12 + as_of.month - 1
    month = _month_number(F.col("ANO_EJE"), F.col("MES_EJE"))
    spent = (
        current_spending_records(read_table(spark, source_dir, "daily_spending").where(month <= now))
        .where(F.col("COD_UNICO").isNotNull())
        .groupBy("COD_UNICO")
        .agg(F.sum("MONTO_DEVENGADO").alias("DEVENGADO"), F.max(F.when(F.col("MONTO_DEVENGADO") > 0, month)).alias("ULTIMO"))
        .where(F.col("ULTIMO") <= now - months)
    )
    active = F.upper(F.btrim("ESTADO", F.lit(" \t\r\n"))) == "ACTIVO"
    projects = (
        read_table(spark, source_dir, "investment_projects")
        .groupBy("COD_UNICO")
        .agg(F.max("MONTO_VIABLE").alias("MONTO_VIABLE"), F.coalesce(F.bool_or(active), F.lit(False)).alias("ACTIVO"))
        .where("ACTIVO")
    )
    last = F.make_date(F.floor(F.col("ULTIMO") / 12).cast("int"), F.col("ULTIMO") % 12 + 1, F.lit(1))
    return (
        projects.join(spent, "COD_UNICO")
        .where("MONTO_VIABLE IS NULL OR DEVENGADO < MONTO_VIABLE")
        .select(
            "COD_UNICO", last.alias("ULTIMO_MES"), (F.lit(now) - F.col("ULTIMO")).cast("int").alias("MESES"),
            "DEVENGADO", "MONTO_VIABLE",
        )
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
SPENDING_BY_RESPONSIBLE_UNIT_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
h AS (SELECT COD_UNICO, COALESCE(FEC_MODI, FEC_VERSION) AS f,
             trim(regexp_replace(upper(strip_accents(UNIDAD_UEI)), '\\s+', ' ', 'g')) AS unit
      FROM execution_history WHERE UNIDAD_UEI IS NOT NULL AND COALESCE(FEC_MODI, FEC_VERSION) IS NOT NULL),
m AS (SELECT DISTINCT COD_UNICO, ANO_EJE, MES_EJE FROM cur WHERE COD_UNICO IS NOT NULL),
r AS (SELECT m.COD_UNICO, m.ANO_EJE, m.MES_EJE, h.unit
      FROM m JOIN h ON h.COD_UNICO = m.COD_UNICO AND m.MES_EJE BETWEEN 1 AND 12
        AND h.f < make_date(m.ANO_EJE + m.MES_EJE // 12, m.MES_EJE % 12 + 1, 1)
      QUALIFY row_number() OVER (PARTITION BY m.COD_UNICO, m.ANO_EJE, m.MES_EJE ORDER BY h.f DESC, h.unit) = 1)
SELECT cur.ANO_EJE, r.unit AS UNIDAD, count(DISTINCT cur.COD_UNICO) AS PROYECTOS,
       COALESCE(sum(cur.MONTO_DEVENGADO), 0.0) AS DEVENGADO
FROM cur LEFT JOIN r USING (COD_UNICO, ANO_EJE, MES_EJE)
WHERE cur.COD_UNICO IS NOT NULL GROUP BY 1, 2
"""

STALLED_PROJECTS_SQL = f"""
WITH cur AS ({CURRENT_SPENDING_SQL}),
s AS (SELECT COD_UNICO, MONTO_DEVENGADO AS dev, make_date(ANO_EJE, MES_EJE, 1) AS mes FROM cur
      WHERE CASE WHEN MES_EJE BETWEEN 1 AND 12 THEN make_date(ANO_EJE, MES_EJE, 1) <= DATE '2024-06-01' END),
p AS (SELECT COD_UNICO, max(MONTO_VIABLE) AS MONTO_VIABLE FROM investment_projects GROUP BY COD_UNICO
      HAVING bool_or(upper(trim(ESTADO, E' \\t\\r\\n')) = 'ACTIVO'))
SELECT COD_UNICO, CAST(max(mes) FILTER (WHERE dev > 0) AS DATE) AS ULTIMO_MES,
       CAST(date_diff('month', max(mes) FILTER (WHERE dev > 0), DATE '2024-06-01') AS INTEGER) AS MESES,
       sum(dev) AS DEVENGADO, any_value(MONTO_VIABLE) AS MONTO_VIABLE
FROM p JOIN s USING (COD_UNICO) GROUP BY COD_UNICO
HAVING MESES >= 3 AND (any_value(MONTO_VIABLE) IS NULL OR sum(dev) < any_value(MONTO_VIABLE))
"""
