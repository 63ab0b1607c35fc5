"""Sources and sinks on folders the tests build: trees, delimited files, table loads."""

import datetime as dt
import os

from caudal.plans.exports import read_csv, write_csv
from caudal.sources.listings import read_tree, scan_tree


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_tree_scan_keeps_relative_paths(spark, scratch):
    root = os.path.join(scratch, "Diaria")
    _write(f"{root}/2024/01/a.csv", b"x")
    _write(f"{root}/2024/02/a.csv", b"yy")
    _write(f"{root}/b.zip", b"zzz")
    _write(f"{scratch}/DiariaOld/c.csv", b"q")
    _write(f"{root}/empty.csv", b"")  # skipped by Spark's file listing
    got = {r.relative_path: r.length for r in scan_tree(spark, root).collect()}
    assert got == {"2024/01/a.csv": 1, "2024/02/a.csv": 2, "b.zip": 3}
    csvs = {r.relative_path for r in read_tree(spark, root, "*.csv").collect()}
    assert csvs == {"2024/01/a.csv", "2024/02/a.csv"}


def test_csv_round_trip_of_awkward_values(spark, scratch):
    # made-up values that stress quoting: separators, quotes, line breaks, padding, empties
    rows = [
        (1, 'a,b', ' pad ', 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, 'say "hi"', "line\r\nbreak", None, None),
        (3, "", None, -0.25, dt.datetime(2024, 2, 29)),
        (None, "ñandú|x", "cr\ronly", 1e-7, dt.datetime(2023, 12, 31, 23, 59, 59, 999999)),
    ]
    df = spark.createDataFrame(rows, "id bigint, s string, t string, x double, ts timestamp_ntz")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_status_report_workbook_holds_the_report(spark, scratch):
    from pyspark.sql import functions as F

    from caudal.plans.transmissions import STATUS_COLUMNS, transmission_status_report
    from caudal.sources.sheets import grid_records
    from caudal.sources.workbooks import read_workbook_grids
    from tests.conftest import DATA

    report = transmission_status_report(spark, os.path.join(DATA, "sf0.001"), folder=scratch)
    grids = read_workbook_grids(spark, scratch)
    assert [r.cells for r in grids.where("row_index = 0").collect()] == [STATUS_COLUMNS]
    back = grid_records(grids, STATUS_COLUMNS).select(
        F.col("TRANS_ANNO").cast("int"), F.col("SEC_EJEC").cast("bigint"), *STATUS_COLUMNS[2:]
    )
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_feed_gates(spark, scratch):
    import datetime as dt

    from caudal.plans.spending import feed_arrival, feed_file_version, spending_feed_load
    from tests.conftest import DATA

    t = dt.datetime
    # made-up listing rows: the 2024 archive in two versions and an upper-case variant
    listing = spark.createDataFrame(
        [("/CONSULTA/f/2024.zip", "2024.zip", False, t(2024, 6, 27, 5)),
         ("/CONSULTA/f/2024.zip", "2024.zip", False, t(2024, 6, 28, 5)),
         ("/CONSULTA/g/2024.ZIP", "2024.ZIP", False, t(2024, 6, 29, 5))],
        "path string, name string, is_dir boolean, modified_at timestamp_ntz",
    )
    assert feed_file_version(listing, 2024) == ("/CONSULTA/f/2024.zip", t(2024, 6, 28, 5))
    assert feed_file_version(listing, 2024, dt.date(2024, 6, 27)) == ("/CONSULTA/f/2024.zip", t(2024, 6, 27, 5))
    assert feed_file_version(listing, 2024, dt.date(2024, 6, 29)) is None
    source = os.path.join(DATA, "sf0.001")
    spending = spark.read.parquet(f"{source}/daily_spending.parquet")
    assert feed_arrival(spending, 2024) is not None and feed_arrival(spending, 1999) is None
    first = spending_feed_load(spark, source, folder=scratch, table="t_feed")
    location = [r for r in spark.sql("DESCRIBE TABLE EXTENDED t_feed").collect() if r.col_name == "Location"]
    again = spending_feed_load(spark, source, folder=scratch, table="t_feed")
    assert location == [r for r in spark.sql("DESCRIBE TABLE EXTENDED t_feed").collect() if r.col_name == "Location"]
    assert first.count() == again.count() == spending.where("ANO_EJE = 2024").count()
    assert spark.read.parquet(f"{scratch}/processed").count() == 1


def test_tree_ingest_writes_latest_delivery_at_relative_paths(spark, scratch):
    from caudal.plans.files import daily_tree_ingest
    from tests.conftest import DATA

    rows = daily_tree_ingest(spark, os.path.join(DATA, "sf0.01"), root="/landing/2023", folder=scratch).collect()
    assert rows
    for r in rows:
        with open(os.path.join(scratch, "files", r.RELATIVE_PATH), "rb") as f:
            assert f.read() == bytes(r.CONTENT)
    written = {
        os.path.relpath(os.path.join(d, n), os.path.join(scratch, "files"))
        for d, _, names in os.walk(os.path.join(scratch, "files")) for n in names
    }
    assert written == {r.RELATIVE_PATH for r in rows}
