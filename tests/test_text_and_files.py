"""Cleaning laws, the delimited-text tokenizer, archives and workbooks."""

import csv
import datetime as dt
import io
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.functions.text import (
    map_text_columns,
    normalize_name,
    sanitize_delimiters,
    strip_newlines_trim,
)
from caudal.sources.workbooks import read_workbook_grids, workbook_grids
from caudal.sinks.workbooks import write_workbooks

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_cleaning_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = map_text_columns(df, sanitize_delimiters)
    twice = map_text_columns(once, sanitize_delimiters)
    got = [r.v for r in once.collect()]
    assert got == [r.v for r in twice.collect()]
    for before, after in zip(values, got):
        assert (before is None) == (after is None)
        if after is not None:
            assert len(after) == len(before)
            assert not any(ch in after for ch in "\r\n|")
    trimmed = map_text_columns(df, strip_newlines_trim)
    t1 = [r.v for r in trimmed.collect()]
    assert t1 == [r.v for r in map_text_columns(trimmed, strip_newlines_trim).collect()]
    for v in t1:
        if v:
            assert "\n" not in v and "\r" not in v and v[0] != " " and v[-1] != " "


@given(TEXT)
def test_normalized_names_are_stable(value):
    n = normalize_name(value)
    assert normalize_name(n) == n
    assert normalize_name(value.lower()) == normalize_name(value.upper()) or "ß" in value or "ı" in value


FIELD = st.text(alphabet=st.sampled_from(list('ab ,;|"\r\nñ\t')), max_size=8)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_workbook_round_trip_keeps_awkward_text(spark, scratch):
    # made-up cell values chosen to stress escaping
    texts = ["a\r\nb", "  padded  ", "x_x0041_y", "ctl\x01z", "año|ñ", "", "<&>", "1e5"]
    rows = [(i % 2, i, t, 1.25 * i, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, n bigint, s string, x double, ts timestamp_ntz")
    summary = write_workbooks(df, scratch, key="k", sheet_name="datos", max_rows=4).collect()
    assert sorted((r.k, r.ROW_COUNT, r.SHEETS) for r in summary) == [(0, 4, 2), (1, 4, 2)]
    grids = read_workbook_grids(spark, scratch).collect()
    body = [r for r in grids if r.row_index > 0]
    assert sorted(r.cells[2] for r in body) == sorted(texts)
    assert {r.cells[4] for r in body} == {"2024-01-02 03:04:05.678"}
    assert {r.sheet_name for r in grids} == {"datos", "datos_2"}


def test_handwritten_workbook_with_shared_strings_and_dates():
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>FECHA</t></si><si><t>NOMBRE</t></si>'
                   '<si><r><t>Jos</t></r><r><t>é</t></r><rPh><t>ホセ</t></rPh></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3" s="1"><v>45310</v></c><c r="C3" t="s"><v>2</v></c></row>'
                   '</sheetData></worksheet>')
    rows = list(workbook_grids(buf.getvalue(), "/x.xlsx"))
    assert rows == [
        ("/x.xlsx", 0, "Hoja1", 0, ["FECHA", "NOMBRE"]),
        ("/x.xlsx", 0, "Hoja1", 2, ["2024-01-19 00:00:00.000", None, "José"]),
    ]


def test_zip_container_with_zip64_records(monkeypatch):
    from caudal.sinks import ziparts

    monkeypatch.setattr(ziparts, "_LIMIT", 10)
    out = io.BytesIO()
    members = [ziparts.deflated("a.txt", b"hello world, longer than ten"), ziparts.deflated("b/c.xml", b"<x/>")]
    ziparts.write_zip(out, members)
    with zipfile.ZipFile(io.BytesIO(out.getvalue())) as z:
        assert z.testzip() is None
        assert z.read("a.txt") == b"hello world, longer than ten" and z.read("b/c.xml") == b"<x/>"


def test_one_key_spread_over_many_sheets(spark, scratch):
    rows = [(1, i) for i in range(23)] + [(2, 0)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    summary = write_workbooks(df, scratch, key="k", max_rows=4).collect()
    assert sorted((r.k, r.ROW_COUNT, r.SHEETS) for r in summary) == [(1, 23, 8), (2, 1, 1)]
    grids = [r for r in read_workbook_grids(spark, scratch).collect() if r.path.endswith("1.xlsx")]
    body = sorted(int(r.cells[1]) for r in grids if r.row_index > 0)
    assert body == list(range(23))
    assert max(r.row_index for r in grids) == 3
