"""Hand-built rows with known answers: NULLs, repeats, thresholds and calendar edges."""

import datetime as dt

from pyspark.sql import functions as F

from caudal.functions.dates import previous_weekday_labels, report_date
from caudal.functions.text import map_text_columns, sanitize_delimiters, strip_newlines_trim
from caudal.operators.profiling import profile_types
from caudal.plans.projects import project_history
from caudal.plans.transmissions import transmission_status

T = dt.datetime


def test_project_history_left_join_fallbacks_and_distinct(spark):
    history = spark.createDataFrame(
        [
            (1, 100, 10, 2018, T(2019, 3, 1), T(2020, 4, 2), "a", "b", "c"),
            (1, 100, 10, 2018, T(2019, 9, 9), T(2020, 4, 2), "a", "b", "c"),
            (1, 101, 10, None, T(2019, 3, 1), T(2020, 4, 2), "a", "b", "c"),
            (2, 102, 20, None, None, T(2021, 5, 3), "a", "b", "c"),
            (9, 103, 30, None, T(2017, 6, 4), None, "a", "b", "c"),
            (None, 104, 30, None, None, None, "a", "b", "c"),
            (None, 104, 30, None, None, None, "a", "b", "c"),
        ],
        "ID_INVERSION bigint, COD_UNICO bigint, SEC_EJEC bigint, ANO_EJEC int, "
        "FEC_VERSION timestamp_ntz, FEC_MODI timestamp_ntz, UNIDAD_OPMI string, UNIDAD_UEI string, UNIDAD_UF string",
    )
    projects = spark.createDataFrame(
        [(1, "p", "q", "r"), (2, "s", "t", "u"), (2, "s", "t", "v"), (None, "x", "y", "z")],
        "ID_PROYECTO bigint, UNIDAD_OPMI string, UNIDAD_UEI string, UNIDAD_UF string",
    )
    got = sorted(tuple(r) for r in project_history(history, projects).collect())
    assert got == sorted(
        [
            (100, 10, 2018, "a", "b", "c", "p", "q", "r", T(2020, 4, 2)),
            (101, 10, 2019, "a", "b", "c", "p", "q", "r", T(2020, 4, 2)),
            (102, 20, 2021, "a", "b", "c", "s", "t", "u", T(2021, 5, 3)),
            (102, 20, 2021, "a", "b", "c", "s", "t", "v", T(2021, 5, 3)),
            (103, 30, 2017, "a", "b", "c", None, None, None, T(2017, 6, 4)),
            (104, 30, None, "a", "b", "c", None, None, None, None),
        ]
    )


def test_transmission_status_independent_maxima(spark):
    log = spark.createDataFrame(
        [
            (2019, 1, T(2024, 1, 30, 8), T(2024, 1, 30, 9)),
            (None, 1, T(2024, 1, 30, 8), T(2024, 1, 30, 9)),
            (2020, 1, T(2024, 1, 30, 8), T(2024, 1, 28, 23, 59, 59)),
            (2020, 1, T(2023, 12, 31, 8), T(2024, 1, 29, 14, 7, 9)),
            (2021, 2, None, None),
            (2021, None, T(2024, 1, 31), T(2024, 1, 31, 0, 0, 5)),
        ],
        "i_trans_anno int, i_sec_ejec bigint, dt_generacion_fecha timestamp_ntz, dt_proceso_inicio timestamp_ntz",
    )
    got = sorted(
        (tuple(r) for r in transmission_status(log, dt.date(2024, 1, 30)).collect()),
        key=lambda r: (r[0], r[1] is None, r[1] or 0),
    )
    assert got == [
        (2020, 1, "30/01/2024", "14:07:09", "SI", None),
        (2021, 2, None, None, "NO", None),
        (2021, None, "31/01/2024", "00:00:05", "NO", None),
    ]


def test_reporting_dates_weekday_rule(spark):
    cases = [
        (dt.date(2024, 1, 1), dt.date(2023, 12, 30), "Dec-29", "Dec-28", "Dec-27"),
        (dt.date(2024, 1, 2), dt.date(2024, 1, 2), "Jan-01", "Dec-29", "Dec-28"),
        (dt.date(2024, 1, 3), dt.date(2024, 1, 3), "Jan-02", "Jan-01", "Dec-29"),
        (dt.date(2024, 1, 4), dt.date(2024, 1, 4), "Jan-03", "Jan-02", "Jan-01"),
        (dt.date(2024, 1, 5), dt.date(2024, 1, 5), "Jan-04", "Jan-03", "Jan-02"),
        (dt.date(2024, 1, 6), dt.date(2024, 1, 6), "Jan-05", "Jan-04", "Jan-03"),
        (dt.date(2024, 1, 7), dt.date(2024, 1, 6), "Jan-05", "Jan-04", "Jan-03"),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 1), "Feb-29", "Feb-28", "Feb-27"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "day date")
    p1, p2, p3 = previous_weekday_labels(F.col("day"))
    got = df.select("day", report_date(F.col("day")), p1, p2, p3).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)


def test_dirty_text_cleaning(spark):
    values = ["a\r\nb", "a|b", " año \n", "a\tb", "", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    p4 = [r.value for r in map_text_columns(df, sanitize_delimiters).collect()]
    p5 = [r.value for r in map_text_columns(df, strip_newlines_trim).collect()]
    assert p4 == ["a++b", "a+b", " año +", "a\tb", "", None]
    assert p5 == ["ab", "a|b", "año", "a\tb", "", None]


def _types(spark, rows, ddl, nullable=False):
    df = spark.createDataFrame(rows, ddl)
    return {
        r.COLUMN_NAME: (r.SQL_TYPE, r.MAX_CHARS, r.MAX_BYTES, r.NULLS)
        for r in profile_types(df, "t", nullable).collect()
    }


def test_type_profile_rules(spark):
    rows = [
        (1, 1.0, T(2024, 1, 1), T(2024, 1, 1, 5), "a", "a", None, "", "007", "año", True),
        (22, 2.5, T(2024, 1, 2), T(2024, 1, 2), "abcde", None, None, "", "007", "año", False),
    ]
    ddl = (
        "i bigint, f double, d timestamp_ntz, t timestamp_ntz, s string, sn string, n string, "
        "e string, z string, u string, b boolean"
    )
    a3 = _types(spark, rows, ddl)
    assert a3["i"][0] == "BIGINT" and a3["f"][0] == "DOUBLE"
    assert a3["d"][0] == "DATE" and a3["t"][0] == "TIMESTAMP_NTZ"
    assert a3["s"] == ("VARCHAR(5)", 5, 5, 0)
    assert a3["sn"] == ("VARCHAR(1)", 1, 1, 1)
    assert a3["n"] == ("VARCHAR(1)", None, None, 2)
    assert a3["e"][0] == "VARCHAR(1)" and a3["z"][0] == "VARCHAR(3)"
    assert a3["u"] == ("VARCHAR(3)", 3, 4, 0)
    assert a3["b"][0] == "BOOLEAN"
    a4 = _types(spark, rows, ddl, nullable=True)
    assert a4["d"][0] == "TIMESTAMP_NTZ" and a4["n"][0] == "VARCHAR(1)"
    nulls = _types(spark, [(None,), (None,)], "x bigint")
    assert nulls["x"][0] == "BIGINT"
    assert _types(spark, [(None,), (None,)], "x bigint", nullable=True)["x"][0] == "VARCHAR(1)"
    empty = _types(spark, [], "x int, s string")
    assert empty["x"][0] == "INT" and empty["s"][0] == "VARCHAR(1)"
    assert _types(spark, [], "x int, s string", nullable=True)["s"][0] == "STRING"


def test_report_labels_are_weekdays_for_any_day(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=20, deadline=None)
    @given(st.lists(st.dates(dt.date(1990, 1, 1), dt.date(2090, 12, 31)), min_size=1, max_size=30))
    def check(days):
        df = spark.createDataFrame([(d,) for d in days], "day date")
        shifted = [
            F.date_sub(F.col("day"), F.element_at(F.array(*[F.lit(o) for o in offs]), F.weekday("day") + 1))
            for offs in ((3, 1, 1, 1, 1, 1, 2), (4, 4, 2, 2, 2, 2, 3), (5, 5, 5, 3, 3, 3, 4))
        ]
        p1, p2, p3 = previous_weekday_labels(F.col("day"))
        for r in df.select("day", report_date(F.col("day")).alias("rd"), *shifted, p1, p2, p3).collect():
            assert r.rd.weekday() not in (0, 6)
            previous = [r[2], r[3], r[4]]
            assert all(d.weekday() < 5 for d in previous)
            assert previous[0] > previous[1] > previous[2] and previous[0] < r.day
            assert [r[5], r[6], r[7]] == [d.strftime("%b-%d") for d in previous]

    check()
