"""Reading spreadsheet workbooks (Office Open XML, ``.xlsx``) in parallel.

Each task decodes its files with the standard library's ``zipfile`` and streaming XML parser.
``read_cells`` gives one typed row per filled cell; ``read_workbook_grids`` gives one row per
sheet row with its cells as text: numbers keep the text the file stores, date cells become
ISO timestamps, booleans TRUE/FALSE, so typing happens afterwards in Spark.

Elements are matched by name whatever their namespace or prefix, and cells and rows without a
reference follow the one before, because programs differ in both.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import fromstring, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Days are counted from here, in workbooks of either date system.
EPOCH_1900 = _dt.datetime(1899, 12, 30)
EPOCH_1904 = _dt.datetime(1904, 1, 1)
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)(\d+)")
# Built-in number formats that show dates or times, in any language.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
# Parts of a number format that don't show a value: quoted text, brackets, escaped
# characters, and characters that only set a width or are repeated.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

GRID_SCHEMA = "path string, sheet_index int, sheet_name string, row_index bigint, cells array<string>"


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _name(el) -> str:
    return el.tag.rpartition("}")[2]


def _string_item(el) -> str:
    """Text of a shared or inline string: its own ``t`` or its rich-text runs' ``t``
    elements (phonetic runs are not part of the value)."""
    own = el.find("{*}t")
    if own is not None:
        return _unescape(own.text or "")
    return _unescape("".join(t.text or "" for r in el.findall("{*}r") for t in r.findall("{*}t")))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def is_date_format(code: str) -> bool:
    """Whether a number format shows a day, month, year or time."""
    bare = _FORMAT_TEXT.sub("", code).lower()
    return bool(re.search(r"[dmyhs]", bare)) and "general" not in bare


def serial_to_datetime(value: float, epoch: _dt.datetime = EPOCH_1900, per_second: int = 1) -> _dt.datetime:
    """The moment a day serial stands for, rounded to the second or a fraction of it. Serials
    before 60 in the 1900 system are a day later than their count from the epoch, because
    that system has a 29 February 1900."""
    early = epoch == EPOCH_1900 and value < 60
    ticks = round((value + early) * 86_400 * per_second)
    return epoch + _dt.timedelta(seconds=ticks // per_second, microseconds=ticks % per_second * 1_000_000 // per_second)


class Workbook:
    """A workbook's sheets and their cells. ``sheets`` lists name and part of each sheet."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        parts = set(self.zip.namelist())
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in parts:
            with self.zip.open("xl/sharedStrings.xml") as f:
                for _, el in iterparse(f):
                    if _name(el) == "si":
                        self.shared.append(_string_item(el))
                        el.clear()
        self.date_styles: set[int] = set()
        if "xl/styles.xml" in parts:
            root = fromstring(self.zip.read("xl/styles.xml"))
            custom = {int(nf.get("numFmtId")): nf.get("formatCode", "") for nf in root.iterfind(".//{*}numFmts/{*}numFmt")}
            for i, xf in enumerate(root.iterfind("{*}cellXfs/{*}xf")):
                form = int(xf.get("numFmtId", "0"))
                if is_date_format(custom[form]) if form in custom else form in _DATE_FORMAT_IDS:
                    self.date_styles.add(i)
        targets = {}
        if "xl/_rels/workbook.xml.rels" in parts:
            for rel in fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                targets[rel.get("Id")] = posixpath.normpath(posixpath.join("/xl", rel.get("Target", ""))).lstrip("/")
        book = fromstring(self.zip.read("xl/workbook.xml"))
        properties = book.find("{*}workbookPr")
        self.epoch = EPOCH_1904 if properties is not None and properties.get("date1904") in ("1", "true", "on") else EPOCH_1900
        self.sheets = []
        for sheet in book.iterfind("{*}sheets/{*}sheet"):
            relation = next((v for k, v in sheet.attrib.items() if k.endswith("}id")), None)
            if targets.get(relation) in parts:
                self.sheets.append((sheet.get("name"), targets[relation]))

    def _value(self, c) -> tuple[str, str] | None:
        """Kind and stored text of a cell; None for a blank one."""
        kind = c.get("t", "n")
        if kind == "inlineStr":
            text = c.find("{*}is")
            return None if text is None else ("text", _string_item(text))
        v = c.find("{*}v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return "text", self.shared[int(v.text)]
        if kind == "b":
            return "boolean", "TRUE" if v.text.strip() in ("1", "true") else "FALSE"
        if kind in ("str", "e"):
            return "error" if kind == "e" else "text", _unescape(v.text)
        if kind == "d":
            return "iso date", v.text.strip()
        return "date" if int(c.get("s", "0")) in self.date_styles else "number", v.text.strip()

    def rows(self, part: str) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        """Index of each row, and column index, kind and text of its filled cells."""
        with self.zip.open(part) as f:
            expected = 0
            for _, el in iterparse(f):
                if _name(el) != "row":
                    continue
                index = int(el.get("r", expected + 1)) - 1
                expected, column, cells = index + 1, 0, []
                for c in el.iterfind("{*}c"):
                    ref = c.get("r")
                    column = _column_index(_REF.match(ref).group(1)) if ref else column
                    if (value := self._value(c)) is not None:
                        cells.append((column, *value))
                    column += 1
                el.clear()
                yield index, cells


def _as_text(kind: str, text: str) -> str:
    """A cell as grid text; dates to the millisecond."""
    if kind != "date":
        return text
    return serial_to_datetime(float(text), per_second=1000).isoformat(sep=" ", timespec="milliseconds")


def workbook_grids(data: bytes, path: str) -> Iterator[tuple]:
    """(path, sheet_index, sheet_name, row_index, cells) for every row of every sheet."""
    book = Workbook(data)
    for i, (name, part) in enumerate(book.sheets):
        for row_index, filled in book.rows(part):
            cells = [None] * (filled[-1][0] + 1 if filled else 0)
            for column, kind, text in filled:
                cells[column] = _as_text(kind, text)
            yield (path, i, name, row_index, cells)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_pydict(
        {f.name: list(c) for f, c in zip(schema, cols)}, schema=schema
    )


def read_workbook_grids(
    spark: SparkSession, folder: str, glob: str = "*.xlsx", batch_rows: int = 10_000
) -> DataFrame:
    """Sheet grids of every workbook below ``folder``, decoded in parallel, one task per
    group of files. Columns: path, sheet_index, sheet_name, row_index, cells."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select("path", "content")
    )
    schema = pa.schema(
        [
            ("path", pa.string()),
            ("sheet_index", pa.int32()),
            ("sheet_name", pa.string()),
            ("row_index", pa.int64()),
            ("cells", pa.list_(pa.string())),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                buf = []
                for row in workbook_grids(content, path):
                    buf.append(row)
                    if len(buf) >= batch_rows:
                        yield _batch(buf, schema)
                        buf = []
                if buf:
                    yield _batch(buf, schema)

    return files.mapInArrow(decode, GRID_SCHEMA)


CELL_SCHEMA = (
    "PATH string, SHEET_NAME string, ROW_NO bigint, COLUMN_NO int, KIND string, TEXT_VALUE string, "
    "NUMBER_VALUE double, DATE_VALUE timestamp_ntz, BOOLEAN_VALUE boolean, ERROR string"
)
_CELLS = pa.schema([
    ("PATH", pa.string()), ("SHEET_NAME", pa.string()), ("ROW_NO", pa.int64()), ("COLUMN_NO", pa.int32()),
    ("KIND", pa.string()), ("TEXT_VALUE", pa.string()), ("NUMBER_VALUE", pa.float64()),
    ("DATE_VALUE", pa.timestamp("us")), ("BOOLEAN_VALUE", pa.bool_()), ("ERROR", pa.string()),
])


def _typed(kind: str, text: str, epoch: _dt.datetime) -> tuple:
    """Kind and the four typed values of a cell."""
    if kind == "number":
        return kind, None, float(text), None, None
    if kind == "date":
        return kind, None, None, serial_to_datetime(float(text), epoch), None
    if kind == "iso date":
        return "date", None, None, _dt.datetime.fromisoformat(text).replace(tzinfo=None), None
    if kind == "boolean":
        return kind, None, None, None, text == "TRUE"
    return kind, text, None, None, None


def _cell_batches(path: str, data: bytes, sheet: str | None, batch_rows: int) -> list[pa.RecordBatch]:
    """Cells of one workbook, held back until all of it has been read."""
    book, whole, rows = Workbook(data), [], []
    sheets = [s for s in book.sheets if sheet in (None, s[0])]
    if not sheets:
        raise ValueError(f"no sheet named {sheet}" if sheet else "no sheets")
    for name, part in sheets:
        for index, cells in book.rows(part):
            rows += [(path, name, index + 1, column + 1, *_typed(kind, text, book.epoch), None) for column, kind, text in cells]
            if len(rows) >= batch_rows:
                whole.append(_batch(rows, _CELLS))
                rows = []
    return [*whole, _batch(rows, _CELLS)] if rows else whole


def read_cells(
    files: DataFrame, path: str = "path", content: str = "content", sheet: str | None = None, batch_rows: int = 20_000
) -> DataFrame:
    """One row per filled cell of the workbooks in ``files``, of all sheets or those named
    ``sheet``: PATH, SHEET_NAME, ROW_NO and COLUMN_NO from 1, KIND (text, number, date,
    boolean or error) and the value in the column of its kind; an error's code counts as text.
    Dates follow the workbook's date system and are rounded to the second. A workbook that
    can't be read, or lacks the sheet, gives one row with only PATH and ERROR."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*[c.to_pylist() for c in batch.columns]):
                try:
                    yield from _cell_batches(name, data or b"", sheet, batch_rows)
                except Exception as e:  # whatever a damaged file makes the decoders raise
                    yield _batch([(name, *[None] * 8, f"{type(e).__name__}: {e}")], _CELLS)

    return files.select(F.col(path), F.col(content)).mapInArrow(decode, CELL_SCHEMA)
