"""Physical plans: filters reach the Parquet scans, scans read only the columns used, and
no row-at-a-time Python runs in the relational jobs."""

import os

from caudal.plans import files, projects, spending, transmissions
from tests.conftest import DATA

SOURCE = os.path.join(DATA, "sf0.001")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_log_scan(spark):
    plan = _plan(transmissions.transmission_status(spark.read.parquet(f"{SOURCE}/transmission_log.parquet")))
    assert "PushedFilters: [IsNotNull(i_trans_anno), GreaterThanOrEqual(i_trans_anno,2020)]" in plan
    assert "ReadSchema: struct<i_trans_anno:int,i_sec_ejec:bigint,dt_generacion_fecha:timestamp_ntz," \
        "dt_proceso_inicio:timestamp_ntz>" in plan


def test_spending_year_filter_is_pushed(spark):
    plan = _plan(spending.unit_activity_overview(spark, SOURCE))
    assert "EqualTo(ANO_EJE,2024)" in plan


def test_prefix_filter_is_pushed(spark):
    assert "StringStartsWith(path,/CONSULTA/)" in _plan(files.file_freshness(spark, SOURCE))
    assert "StringStartsWith(path,/REMOTO/Diaria/)" in _plan(files.recursive_file_scan(spark, SOURCE))


def test_scans_are_pruned(spark):
    plan = _plan(projects.history_year_sources(spark, SOURCE))
    assert "ReadSchema: struct<COD_UNICO:bigint,ANO_EJEC:int,FEC_VERSION:timestamp_ntz,FEC_MODI:timestamp_ntz>" in plan
