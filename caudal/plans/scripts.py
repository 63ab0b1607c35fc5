"""Running user SQL scripts of several statements over the tables."""

from __future__ import annotations

import datetime as _dt
import re
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.storage import read_table, run_folder

LOG_SCHEMA = (
    "STATEMENT_NO int, STATEMENT string, STARTED_AT timestamp_ntz, FINISHED_AT timestamp_ntz, "
    "STATUS string, ERROR string"
)


_QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`", re.S)
_OPENS = re.compile(r"\bBEGIN\b|(?<!END )\bCASE\b", re.I)
_CLOSES = re.compile(r"\bEND\b(?! (?:IF|WHILE|LOOP|REPEAT|FOR)\b)", re.I)


def _whole_blocks(pieces: list[str]) -> list[str]:
    """Pieces of a script with those of each ``BEGIN ... END`` block joined again, so that
    Spark runs the block as one statement, with its variables and handlers."""
    out, block = [], []
    for piece in pieces:
        if not block and not re.match(r"BEGIN\b", piece, re.I):
            out.append(piece)
            continue
        block.append(piece)
        text = " ".join(_QUOTED.sub("''", "; ".join(block)).split())
        if len(_OPENS.findall(text)) <= len(_CLOSES.findall(text)):
            out.append("; ".join(block))
            block = []
    return [*out, "; ".join(block)] if block else out


def split_statements(script: str) -> list[str]:
    """Statements of ``script`` separated by ';' outside quotes, back-quoted names, comments
    and ``BEGIN ... END`` blocks; empty statements are dropped. Optimizer hints
    (``/*+ ... */``) stay."""
    out, buf = [], []
    i, n = 0, len(script)
    quote = None
    while i < n:
        ch = script[i]
        if quote:
            buf.append(ch)
            if ch == quote:
                quote = None
            elif ch == "\\" and quote != "`" and i + 1 < n:
                buf.append(script[i + 1])
                i += 1
        elif ch in ("'", '"', "`"):
            quote = ch
            buf.append(ch)
        elif script.startswith("--", i):
            j = script.find("\n", i)
            i = n if j < 0 else j
            continue
        elif script.startswith("/*", i) and not script.startswith("/*+", i):
            j = script.find("*/", i + 2)
            i = n if j < 0 else j + 2
            buf.append(" ")
            continue
        elif ch == ";":
            out.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    out.append("".join(buf))
    return _whole_blocks([s.strip() for s in out if s.strip()])


def run_script(
    spark: SparkSession, script: str, log_folder: str | None = None, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run each statement in order. ``args`` gives the values of named parameters
    (``:name``) in the statements. A failing statement is logged with its time and error
    and the script goes on. Queries run to completion without collecting their rows (the
    ``noop`` sink). Returns the log, also appended to ``log_folder`` when given."""
    log = []
    for no, statement in enumerate(split_statements(script), 1):
        started = _dt.datetime.now()
        try:
            result = spark.sql(statement, args=args)
            if result.columns and not statement.split(None, 1)[0].upper() in {
                "SHOW", "DESCRIBE", "DESC", "EXPLAIN", "SET",
            }:
                result.write.format("noop").mode("overwrite").save()
            status, error = "OK", None
        except Exception as e:  # the statement failed: log it and go on
            status, error = "ERROR", f"{type(e).__name__}: {e}"
        log.append((no, statement, started, _dt.datetime.now(), status, error))
    df = spark.createDataFrame(log, LOG_SCHEMA)
    if log_folder:
        df.write.mode("append").parquet(log_folder)
        return spark.read.parquet(log_folder)
    return df


# A monthly summary script over the spending feed; the third statement names a table
# that does not exist, to show that the run logs it and continues.
SAMPLE_SCRIPT = """
-- current month totals per unit
CREATE OR REPLACE TEMP VIEW gasto_actual AS
  SELECT ANO_EJE, MES_EJE, SEC_EJEC, SUM(MONTO_DEVENGADO) AS DEVENGADO, COUNT(*) AS FILAS
  FROM daily_spending GROUP BY ANO_EJE, MES_EJE, SEC_EJEC;
SELECT u.NOMBRE_EJECUTORA, g.* FROM gasto_actual g JOIN exec_units u ON g.SEC_EJEC = u.SEC_EJEC;
SELECT * FROM resumen_inexistente;
CREATE OR REPLACE TEMP VIEW unidades_sin_gasto AS
  SELECT * FROM exec_units WHERE SEC_EJEC NOT IN (SELECT SEC_EJEC FROM daily_spending);
SELECT COUNT(*) FROM unidades_sin_gasto
"""


def sql_script_run(
    spark: SparkSession, source_dir: str, script: str = SAMPLE_SCRIPT, folder: str | None = None
) -> DataFrame:
    """Register the budget tables as views and run ``script``, logging failures."""
    folder = folder or run_folder(spark, "sql_script_run")
    for name in ("daily_spending", "exec_units", "execution_history", "transmission_log"):
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    return run_script(spark, script, f"{folder}/log")


def read_script(spark: SparkSession, path: str) -> str:
    """Text of a UTF-8 script file in any folder that Spark can read."""
    return spark.read.text(path, wholetext=True).first()["value"]


VARIABLES_COLUMNS = (
    "COD_UNICO BIGINT, UNIDADES BIGINT, MESES BIGINT, FUENTES BIGINT, CLASIFICADORES BIGINT, "
    "PRIMER_MES INT, ULTIMA_CARGA TIMESTAMP_NTZ"
)


def sql_file_variables(
    spark: SparkSession, source_dir: str, year: int = 2024, script_path: str | None = None, folder: str | None = None
) -> DataFrame:
    """Fill the table ``project_variables`` by a script file that takes the budget year as
    ``:year``; without ``script_path`` the packaged ``project_variables.sql`` runs.

    Every statement is logged with its time and full error. If one fails, the job fails
    after the script's end, because the table may then hold an earlier run's rows.
    """
    folder = folder or run_folder(spark, "sql_file_variables")
    if script_path:
        script = read_script(spark, script_path)
    else:
        script = resources.files("caudal.plans").joinpath("project_variables.sql").read_text("utf-8")
    read_table(spark, source_dir, "daily_spending").createOrReplaceTempView("daily_spending")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS project_variables ({VARIABLES_COLUMNS}) USING parquet LOCATION '{folder}/table'"
    )
    failed = run_script(spark, script, f"{folder}/log", {"year": year}).where(F.col("STATUS") == "ERROR").first()
    if failed:
        raise RuntimeError(f"statement {failed['STATEMENT_NO']} of the script failed: {failed['ERROR']}")
    return spark.table("project_variables")


# Reference SQL (DuckDB dialect) stating what ``sql_file_variables`` returns.
PROJECT_VARIABLES_SQL = """
SELECT COD_UNICO, count(DISTINCT SEC_EJEC) AS UNIDADES, count(DISTINCT MES_EJE) AS MESES,
       count(DISTINCT FUENTE_FINANC) AS FUENTES, count(DISTINCT ID_CLASIFICADOR) AS CLASIFICADORES,
       min(MES_EJE) AS PRIMER_MES, max(FECHA_CARGA) AS ULTIMA_CARGA
FROM daily_spending WHERE ANO_EJE = 2024 AND COD_UNICO IS NOT NULL GROUP BY COD_UNICO
"""
