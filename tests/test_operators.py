"""Distributed operators against brute-force answers on small made-up data."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from caudal.operators.latest import current_spending_records
from caudal.operators.quantiles import exact_quantile
from caudal.operators.sequences import previous_in_order, running_count
from caudal.plans.spending import SPENDING_COLUMNS, merge_current_records


def test_exact_quantile_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = rng.choice([1, 2, 3, 10, 501])
        rows += [(g, float(rng.choice([rng.randint(0, 20), rng.random()]))) for _ in range(n)]
    rows.append((5, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.N, r.VALUE) for r in exact_quantile(df, ["g"], "v", 0.5, F.ceil(F.col("N") / 2)).collect()}
    for g in range(5):
        vals = sorted(v for gg, v in rows if gg == g)
        k = -(-len(vals) // 2)
        assert got[g] == (len(vals), vals[k - 1])
    assert 5 not in got


def test_sequence_steps_across_chunks(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = sorted({("h%d" % rng.randint(0, 2), base + dt.timedelta(minutes=rng.randint(0, 600))) for _ in range(300)})
    flags = {r: rng.random() < 0.4 for r in rows}
    df = spark.createDataFrame([(h, t, flags[(h, t)]) for h, t in rows], "h string, t timestamp_ntz, f boolean")
    chunk = F.date_trunc("hour", F.col("t"))
    prev = {(r.h, r.t): r.PREV for r in previous_in_order(df, ["h"], "t", chunk).collect()}
    cnt = {(r.h, r.t): r.RUNNING for r in running_count(df, ["h"], "t", F.col("f"), chunk).collect()}
    for host in {h for h, _ in rows}:
        times = [t for h, t in rows if h == host]
        running = 0
        for i, t in enumerate(times):
            assert prev[(host, t)] == (times[i - 1] if i else None)
            running += flags[(host, t)]
            assert cnt[(host, t)] == running


def _spending_rows(spark, rows):
    ddl = (
        "ANO_EJE int, MES_EJE int, SEC_EJEC bigint, SEC_FUNC int, COD_UNICO bigint, FUENTE_FINANC string, "
        "ID_CLASIFICADOR bigint, GENERICA string, ESPECIFICA_DET string, META_NOMBRE string, MONTO_PIA double, "
        "MONTO_PIM double, MONTO_CERTIFICADO double, MONTO_DEVENGADO double, MONTO_GIRADO double, "
        "FECHA_CARGA timestamp_ntz, ARCHIVO string"
    )
    return spark.createDataFrame(rows, ddl)


def _row(month, func, dev, loaded):
    return (2024, month, 1, func, None, "RO", 10, "G", "E", "meta", 1.0, 2.0, 3.0, dev, 1.0,
            dt.datetime(2024, 6, loaded), "2024.zip")


def test_spending_merge_in_batches_equals_one_merge(spark, scratch):
    rows = [_row(1, 1, 5.0, 1), _row(1, 1, 6.0, 2), _row(1, 1, 6.0, 2), _row(2, 1, 7.0, 1),
            _row(1, 2, 1.0, 3), _row(1, 2, 2.0, 3)]
    df = _spending_rows(spark, rows)
    expected = sorted(tuple(r) for r in current_spending_records(df).collect())
    assert len(expected) == 4
    target = f"{scratch}/target"
    for i, day in enumerate((1, 2, 3)):
        merge_current_records(spark, target, df.where(F.dayofmonth("FECHA_CARGA") == day), f"{scratch}/s{i}")
    merge_current_records(spark, target, df, f"{scratch}/again")
    got = sorted(tuple(r) for r in spark.read.parquet(target).select(*SPENDING_COLUMNS).collect())
    assert got == expected


def test_median_of_even_count_is_lower_middle(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (4, 1, 3, 2)], "g int, v double")
    (r,) = exact_quantile(df, ["g"], "v", 0.5, F.ceil(F.col("N") / 2)).collect()
    assert r.VALUE == 2.0 and np.median([1, 2, 3, 4]) == 2.5


def test_numbering_is_a_bijection_under_any_partitioning(spark):
    from caudal.operators.numbering import number_within_groups

    rng = random.Random(11)
    # made-up rows with repeats and NULLs; one group holds most of them
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, "x", "y"]), rng.randint(0, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, s string, v int")
    for parts in (1, 7):
        numbered = number_within_groups(df.repartition(parts), ["g"], "n", buckets=16).collect()
        assert len(numbered) == len(rows)
        by_group = {}
        for r in numbered:
            by_group.setdefault(r.g, []).append(r.n)
        for g, ns in by_group.items():
            assert sorted(ns) == list(range(1, sum(1 for x in rows if x[0] == g) + 1))
