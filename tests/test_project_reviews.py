"""Project reviews, the transmission backlog and the live budget status on small and growing tables."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.plans import backlog, duplicates, project_spending
from caudal.storage import read_table
from caudal.streaming import budget
from tests.conftest import data_dir
from tests.oracle import same_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_budget_status_over_a_growing_feed(spark, scratch):
    """Reloads arrive before and after the loads they replace, and one batch comes twice."""
    source = data_dir("odd")
    feed, units = read_table(spark, source, "daily_spending"), read_table(spark, source, "exec_units")
    units.write.parquet(f"{scratch}/in/exec_units.parquet")
    part = F.pmod(F.xxhash64(*feed.columns), F.lit(2))
    for turn in (0, 1):
        feed.where(part == turn).coalesce(1).write.mode("append").parquet(f"{scratch}/in/daily_spending.parquet")
        status = budget.budget_status_stream(spark, f"{scratch}/in", f"{scratch}/out")
    budget.budget_batch(feed.where(part == 0), units, f"{scratch}/out")
    again = budget.budget_status_stream(spark, f"{scratch}/in", f"{scratch}/out")
    whole = rows_of(budget.budget_status_stream(spark, source))
    assert same_rows(rows_of(status), whole) and same_rows(rows_of(again), whole)


def test_similar_names_meet_whatever_their_spelling(spark):
    names = [
        (1, "Mejoramiento del puente Río Seco"), (2, "PUENTE RIO SECO:\nmejoramiento del"), (3, None), (3, "¡!"),
        (4, "Mejoramiento del puente Alto"), (5, "Mejoramiento del colegio"), (5, "Puente del Río Seco, mejoramiento"),
    ]
    frame = spark.createDataFrame(names, "COD_UNICO long, NOMBRE_INVERSION string")
    found = {(a, b): s for a, b, s in rows_of(duplicates.similar_names(frame.unionByName(frame), 0.01))}
    assert all(abs(found[pair] - 1) < 1e-9 for pair in [(1, 2), (1, 5), (2, 5)])
    # All four projects with words use two of the words, which therefore weigh nothing.
    assert not {3} & {c for pair in found for c in pair}
    assert rows_of(duplicates.similar_names(frame.where("COD_UNICO = 3"))) == []


@pytest.mark.parametrize("least", [0.301, 0.501, 0.801])
def test_names_in_blocks_lose_no_similar_pair(spark, monkeypatch, least):
    """Made-up names over few words, so that many meet on each word and fill several blocks.
    No pair lies on a limit, where rounding would decide."""
    monkeypatch.setattr(duplicates, "BLOCK", 7)
    draw = random.Random(3)
    names = {code: " ".join(draw.choices("ABCDEFGHIJKLMNOPQRST", range(1, 21), k=draw.randint(1, 7))) for code in range(150)}
    sets = {code: set(name.split()) for code, name in names.items()}
    uses = Counter(word for words in sets.values() for word in words)

    def weight(words):
        return sum(math.log(len(sets) / uses[w]) for w in words)

    wanted = {(a, b): weight(sets[a] & sets[b]) / weight(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert min(abs(s - least) for s in wanted.values()) > 1e-9
    frame = spark.createDataFrame(list(names.items()), "COD_UNICO long, NOMBRE_INVERSION string")
    found = rows_of(duplicates.similar_names(frame, least))
    assert same_rows(found, [(*pair, s) for pair, s in wanted.items() if s >= least])


def test_backlog_peaks_within_and_between_days(spark, scratch):
    def at(day, hour, minute=0):
        return dt.datetime(2024, 1, day, hour, minute)

    log = [
        (1, at(1, 9), at(1, 10), "PROCESADO"), (2, at(1, 9, 30), at(2, 8), "PROCESADO"), (3, at(1, 10), at(2, 8), "PROCESADO"),
        (4, at(2, 8), at(2, 8), "PROCESADO"), (5, at(2, 12), None, " pendiente "), (6, None, at(3, 1), "PROCESADO"),
        (7, at(4, 0), at(4, 0, 1), "PROCESADO"), (7, at(4, 0), at(4, 0, 1), "PROCESADO"),
    ]
    spark.createDataFrame(
        log, "id int, dt_generacion_fecha timestamp_ntz, dt_proceso_inicio timestamp_ntz, s_estado string"
    ).write.parquet(f"{scratch}/transmission_log.parquet")
    assert sorted(rows_of(backlog.transmission_backlog(spark, scratch))) == [
        (dt.date(2024, 1, 1), 3, 1, 2, at(1, 9, 30), 0),
        (dt.date(2024, 1, 2), 2, 3, 2, at(2, 0), 1),
        (dt.date(2024, 1, 4), 1, 1, 1, at(4, 0), 1),
    ]


def test_spending_follows_the_unit_of_the_month(spark):
    history = spark.createDataFrame(
        [(1, "Únidad  b", dt.datetime(2024, 1, 31, 23)), (1, "A", dt.datetime(2024, 2, 1)), (1, "c", dt.datetime(2024, 2, 1)), (1, None, dt.datetime(2024, 3, 1))],
        "COD_UNICO long, UNIDAD_UEI string, FEC_MODI timestamp_ntz",
    ).withColumn("FEC_VERSION", F.lit(None).cast("timestamp_ntz"))
    january, february = 2024 * 12, 2024 * 12 + 1
    assert sorted(rows_of(project_spending.responsible_units(history))) == [(1, january, "UNIDAD B"), (1, february, "A")]
