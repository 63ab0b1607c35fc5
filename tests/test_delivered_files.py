"""Delivered archives and CSV files without a declared schema, against plain Python versions."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter
from zlib import crc32

import pytest

from caudal.plans import files
from caudal.storage import read_table
from tests.conftest import data_dir

DROPS = "path string, modified_at timestamp_ntz, content binary"
DAY = dt.datetime(2024, 1, 1)


def number(n):
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def block(*fields, data=b""):
    header = b"".join(number(f) if isinstance(f, int) else f for f in fields)
    header = number(len(header)) + header
    return crc32(header).to_bytes(4, "little") + header + data


def member(name, data, method=0, checksum=None, kind=4, flags=2):
    check = (crc32(data) if checksum is None else checksum).to_bytes(4, "little")
    return block(2, flags, len(data), kind, len(data), 0, check if kind & 4 else b"", method, 1, len(name.encode()), name.encode(), data=data)


def plain_columns(path, modified, text):
    """Columns of a file without quoted NA, by the csv module."""
    sep = next((s for s in ",;|" if s in text.split("\n", 1)[0]), ",")
    header, *records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r] or [[]]
    for i, name in enumerate(header):
        values = [r[i] if i < len(r) else "" for r in records]
        given = [v.strip(" ") for v in values if v not in ("", "NA")]
        whole = all(re.fullmatch(r"[+-]?\d+", v) and -(1 << 63) <= int(v) < 1 << 63 for v in given)
        decimal = all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in given)
        kind = "string" if not given else "bigint" if whole else "double" if decimal else "string"
        yield path, modified, i + 1, name, kind, len(records), len(values) - len(given)


def test_inferred_columns_of_delivered_files(spark, scratch):
    source = data_dir("sf0.01")
    got = files.csv_inferred_load(spark, source, scratch)
    wanted, values = Counter(), Counter()
    for r in read_table(spark, source, "file_drops").collect():
        if r.path.lower().endswith(".csv"):
            wanted.update(plain_columns(r.path, r.modified_at, bytes(r.content).decode()))
    assert Counter(map(tuple, got.select("PATH", "MODIFIED_AT", "POSITION", "COLUMN_NAME", "DATA_TYPE", "RECORDS", "MISSING").collect())) == wanted
    loaded = 0
    for layout in os.listdir(f"{scratch}/tables"):
        table = spark.read.parquet(f"{scratch}/tables/{layout}")
        types = {f.name: f.dataType.simpleString() for f in table.schema.fields[3:]}
        for path, modified in table.select("PATH", "MODIFIED_AT").distinct().collect():
            assert types == {w[3]: w[4] for w in wanted if w[:2] == (path, modified)}
        loaded += table.count()
    assert loaded == sum(w[5] for w in wanted if w[2] == 1)


def test_types_of_odd_columns(spark, scratch):
    text = 'a;A;;big;exp;blank;none\n 1 ;x;1;9223372036854775808;-1.5e3; ;NA\n+2;"";NA;1;.5;1;\n3\n'
    rows = [("a.csv", DAY, text.encode()), ("b.CSV", DAY, b"one,two"), ("c.csv", DAY, b""), ("d.csv", DAY, b'h\n"1'), ("e.csv", DAY, b"\xff")]
    spark.createDataFrame(rows, DROPS).write.parquet(f"{scratch}/in/file_drops.parquet")
    got = {(r.PATH, r.POSITION): (r.DATA_TYPE, r.RECORDS, r.MISSING) for r in files.csv_inferred_load(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    kinds = ["bigint", "string", "bigint", "double", "double", "string", "string"]
    missing = [0, 2, 2, 1, 1, 1, 3]
    assert got == {("a.csv", i): (k, 3, m) for i, (k, m) in enumerate(zip(kinds, missing), 1)} | {("b.CSV", 1): ("string", 0, 0), ("b.CSV", 2): ("string", 0, 0)}
    table = spark.read.parquet(f"{scratch}/out/tables/*")
    assert table.columns[3:] == ["a", "A_2", "COLUMN_3", "big", "exp", "blank", "none"]
    assert sorted(r.a for r in table.collect()) == [1, 2, 3]
    assert {r.PATH for r in spark.read.parquet(f"{scratch}/out/rejected").collect()} == {"d.csv", "e.csv"}
