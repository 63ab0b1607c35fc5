"""Stream jobs over small made-up landings: restarts, late and repeated rows, and a
micro-batch replayed after a failure."""

import datetime as dt
import io
import os
import zipfile
from caudal.plans.transmissions import latest_transmissions, transmission_status
from caudal.streaming import files as file_stream
from caudal.streaming import transmissions as status_stream

SAMPLE_DDL = (
    "SAMPLE_TS timestamp_ntz, HOST string, IP string, CPU double, RAM double, DISK_E bigint, "
    "DISK_C bigint, FREE_E bigint, FREE_C bigint, TBS_FREE_MB bigint"
)
GIB = 2**30


def _sample(day, hour, host, cpu, free_e_gib=100, tbs=9000):
    return (dt.datetime(2024, 3, day, hour, 5), host, "10.0.0.1", float(cpu), 50.0,
            500 * GIB, 100 * GIB, free_e_gib * GIB, 50 * GIB, tbs)


# made-up sample batches: the third lands late (ten days earlier) and repeats a row
BATCHES = [
    [_sample(20, 1, "a", 90), _sample(20, 1, "a", 10), _sample(20, 2, "b", 10, tbs=None)],
    [_sample(21, 1, "a", 10, free_e_gib=19), _sample(21, 1, "a", 10, free_e_gib=19), _sample(21, 3, "b", 95)],
    [_sample(10, 4, "a", 99), _sample(20, 1, "a", 90), _sample(21, 3, "b", 20)],
]


def _land(spark, folder, batches, ddl):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/b{i}")
        part = [f for f in os.listdir(f"{folder}/b{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{folder}/landing", exist_ok=True)
        target = f"{folder}/landing/chunk-{i:03d}.parquet"
        os.replace(f"{folder}/b{i}/{part}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder, ddl):
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landing")


LOG_DDL = (
    "i_trans_anno int, i_sec_ejec bigint, dt_generacion_fecha timestamp_ntz, "
    "dt_proceso_inicio timestamp_ntz"
)


def test_status_stream_equals_batch_report(spark, scratch):
    t = dt.datetime
    # made-up log rows; the last batch repeats a row and brings an older generation time
    batches = [
        [(2024, 1, t(2024, 6, 29, 8), t(2024, 6, 29, 9)), (2019, 1, t(2024, 6, 30), None)],
        [(2024, 1, t(2024, 6, 30, 7), None), (2023, None, None, t(2024, 1, 2, 3, 4, 5))],
        [(2024, 1, t(2024, 6, 1), t(2024, 6, 30, 23, 59, 59)), (2024, 1, t(2024, 6, 30, 7), None)],
    ]
    _land(spark, scratch, batches, LOG_DDL)
    out = f"{scratch}/out"
    status_stream.run_status_stream(_stream(spark, scratch, LOG_DDL), out)
    every = spark.createDataFrame([r for b in batches for r in b], LOG_DDL)
    status_stream.status_batch(latest_transmissions(every), 7, out)
    for as_of in (dt.date(2024, 6, 30), dt.date(2024, 7, 1)):
        got = status_stream.status_table(spark, out, as_of).collect()
        expected = transmission_status(every, as_of).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_file_ingest_parses_each_delivery_and_quarantines_bad_ones(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        # made-up spending members
        z.writestr("p1.csv", "ANO_EJE;SEC_EJEC;META_NOMBRE\n2024; 7 ;\"a;b\"\n")
        z.writestr("p2.csv", "ANO_EJE|SEC_EJEC\nNA|x\n")
    good = buf.getvalue()
    t = dt.datetime
    deliveries = [
        [("/in/a.csv", t(2024, 1, 1), bytearray(b"ANO_EJE,MONTO_PIM\n2023,1.5\n"))],
        [("/in/b.zip", t(2024, 1, 2), bytearray(good)), ("/in/c.zip", t(2024, 1, 3), bytearray(good[:30]))],
        [("/in/a.csv", t(2024, 2, 1), bytearray(b"ANO_EJE,MONTO_PIM\n2024, 2 \n")),
         ("/in/d.rar", t(2024, 2, 2), bytearray(b"Rar!"))],
    ]
    ddl = "path string, modified_at timestamp_ntz, content binary"
    _land(spark, scratch, deliveries, ddl)
    out = f"{scratch}/out"
    file_stream.run_file_ingest(_stream(spark, scratch, ddl), out)
    file_stream.ingest_batch(spark.createDataFrame(deliveries[1], ddl), 1, out)
    got = sorted(
        (r.PATH, r.MODIFIED_AT.month, r.MEMBER, r.RECORD_NO, r.ANO_EJE, r.SEC_EJEC, r.META_NOMBRE, r.MONTO_PIM)
        for r in file_stream.ingested_records(spark, out).collect()
    )
    assert got == [
        ("/in/a.csv", 1, None, 1, 2023, None, None, 1.5),
        ("/in/a.csv", 2, None, 1, 2024, None, None, 2.0),
        ("/in/b.zip", 1, "p1.csv", 1, 2024, 7, "a;b", None),
        ("/in/b.zip", 1, "p2.csv", 1, None, None, None, None),
    ]
    bad = {r.PATH for r in file_stream.quarantined_files(spark, out).collect()}
    assert bad == {"/in/c.zip", "/in/d.rar"}


def test_landed_files_are_ingested_once_and_moved_aside(spark, scratch):
    landing, archive, out = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/out"
    # made-up delivered files in dated folders
    os.makedirs(f"{landing}/d1")
    with open(f"{landing}/d1/a.csv", "wb") as f:
        f.write(b"ANO_EJE|SEC_EJEC\n2024|5\n2023|6\n")
    file_stream.run_file_ingest(file_stream.delivery_stream(spark, landing, archive, 1), out)
    os.makedirs(f"{landing}/d2")
    with open(f"{landing}/d2/a.csv", "wb") as f:
        f.write(b"ANO_EJE;SEC_EJEC\n2022;7\n")
    file_stream.run_file_ingest(file_stream.delivery_stream(spark, landing, archive, 1), out)
    file_stream.run_file_ingest(file_stream.delivery_stream(spark, landing, archive, 1), out)
    got = sorted((r.ANO_EJE, r.SEC_EJEC) for r in file_stream.ingested_records(spark, out).collect())
    assert got == [(2022, 7), (2023, 6), (2024, 5)]
    assert not os.path.exists(f"{landing}/d1/a.csv")
