"""Workbooks as other programs write them, on small made-up files."""

import datetime as dt
import io
import zipfile

import pytest

from caudal.plans import donations
from caudal.sources.workbooks import is_date_format, read_cells, read_workbook_grids, serial_to_datetime

RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = """<styleSheet xmlns="m"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='0.0" dias"'/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/></cellXfs></styleSheet>"""
MOMENT = "45292.5000057"  # 2024-01-01 12:00:00.49 in the 1900 system


def book(*sheets, date1904="0", shared=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        listed = "".join(f'<x:sheet name="{name}" r:id="r{i}"/>' for i, (name, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<x:workbook xmlns:x="m" xmlns:r="{RELS}"><x:workbookPr date1904="{date1904}"/><x:sheets>{listed}</x:sheets></x:workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", "<R>" + "".join(f'<S Id="r{i}" Target="{"/xl/" * (i % 2)}s{i}.xml"/>' for i in range(len(sheets))) + "</R>")
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", f"<sst>{shared}</sst>")
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/s{i}.xml", f"<worksheet><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


SHARED = "<si><t>FECHA</t></si><si><r><t> a</t></r><r><t>ñ_x000D_\n</t></r><rPh><t>no</t></rPh></si>"
MIXED = f"""<row r="2"><c r="B2" t="s"><v>1</v></c><c s="1"/><c s="2"><v>{MOMENT}</v></c><c r="AA2" s="3"><v>1.5E2</v></c></row>
<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>done</v></c><c t="d"><v>2024-02-29T10:00:00</v></c>
<c t="inlineStr"><is><t xml:space="preserve"> x </t></is></c><c><f>1+1</f><v>2</v></c><c s="1"><f>1/0</f></c></row>"""


def files(spark, *books):
    return spark.createDataFrame([(f"{i}.xlsx", b) for i, b in enumerate(books)], "path string, content binary")


def test_cells_are_typed(spark):
    cut = book(("A", MIXED * 50), shared=SHARED)
    damaged = bytearray(cut)
    damaged[cut.index(b"xl/s0.xml") + 40] ^= 0xFF
    got = read_cells(files(spark, book(("A", MIXED), ("B", '<row r="9"/>'), shared=SHARED), cut[:-300], bytes(damaged), None)).collect()
    noon = dt.datetime(2024, 1, 1, 12)
    assert [tuple(r)[1:9] for r in got if r.PATH == "0.xlsx"] == [
        ("A", 2, 2, "text", " añ\r\n", None, None, None), ("A", 2, 4, "date", None, None, noon, None),
        ("A", 2, 27, "number", None, 150.0, None, None), ("A", 3, 1, "boolean", None, None, None, True),
        ("A", 3, 2, "error", "#N/A", None, None, None), ("A", 3, 3, "text", "done", None, None, None),
        ("A", 3, 4, "date", None, None, dt.datetime(2024, 2, 29, 10), None), ("A", 3, 5, "text", " x ", None, None, None),
        ("A", 3, 6, "number", None, 2.0, None, None),
    ]
    assert [(r.PATH, r.SHEET_NAME, r.ERROR is not None) for r in got if r.PATH != "0.xlsx"] == [(f"{i}.xlsx", None, True) for i in (1, 2, 3)]


def test_grids_hold_the_same_cells_as_text(spark, scratch):
    with open(f"{scratch}/a.xlsx", "wb") as f:
        f.write(book(("A", MIXED), shared=SHARED))
    first, second = [r.cells for r in read_workbook_grids(spark, scratch).collect()]
    assert first[:4] == [None, " añ\r\n", None, "2024-01-01 12:00:00.492"] and first[26] == "1.5E2" and len(first) == 27
    assert second == ["TRUE", "#N/A", "done", "2024-02-29T10:00:00", " x ", "2"]


@pytest.mark.parametrize("code, shows_date", [
    ("General", False), ("0.00", False), ("dd/mm/yyyy", True), ("[$-280A]hh:mm", True), ("[Red]#,##0", False),
    ('0" dias"', False), (r"0\d", False), ("yyyy;@", True), ("_-* #,##0_d", False), ("[h]:mm", True),
])
def test_formats_that_show_a_date(code, shows_date):
    assert is_date_format(code) == shows_date


def test_both_date_systems():
    days = [serial_to_datetime(n) for n in (1, 59, 61, 45292)]
    assert days == [dt.datetime(1900, 1, 1), dt.datetime(1900, 2, 28), dt.datetime(1900, 3, 1), dt.datetime(2024, 1, 1)]
    assert serial_to_datetime(43830.25, dt.datetime(1904, 1, 1)) == dt.datetime(2024, 1, 1, 6)


def test_donations_by_sheet_name(spark):
    text = lambda v: f'<c t="str"><v>{v}</v></c>'
    header = "<row>" + "".join(map(text, ["CANTIDAD", "FECHA", "DONANTE", "REGISTRADO", "VALOR_SOLES", "ENTIDAD", "ENTREGADO", "FECHA"])) + "</row>"
    rows = [
        f'<row>{text(" 7 ")}<c s="1"><v>43830</v></c>{text(" A ")}<c s="2"><v>43830.5</v></c><c><v>2.5</v></c><c><v>300777</v></c><c t="b"><v>0</v></c><c s="1"><v>1</v></c></row>',
        f'<row><c><v>1.5</v></c>{text("31/02/2024")}<c><v>5</v></c>{text("x")}{text("3")}{text("1e3")}<c t="e"><v>#REF!</v></c></row>',
        '<row><c s="1"/></row>',
        f'<row>{text("99999999999999999999")}{text("05/03/2024")}</row>',
        f'<row r="9"><c r="Z9"><v>1</v></c></row>',
    ]
    books = files(spark, book(("Notas", rows[0]), ("Donaciones", header + "".join(rows)), date1904="1"), book(("donaciones", header)), book(("Donaciones", header)))
    cells = read_cells(books, sheet="Donaciones")
    assert [(r.PATH, r.ERROR) for r in cells.where("ERROR IS NOT NULL").collect()] == [("1.xlsx", "ValueError: no sheet named Donaciones")]
    got = sorted(donations.donations_from_cells(cells.where("ERROR IS NULL").drop("ERROR")).collect())
    day = dt.date(2024, 1, 1)
    assert [tuple(r)[1:] for r in got] == [
        (2, day, 300777, " A ", None, 7, 2.5, False, dt.datetime(2024, 1, 1, 12)),
        (3, *[None] * 8), (5, dt.date(2024, 3, 5), *[None] * 7), (9, *[None] * 8),
    ]
