"""Writing spreadsheet workbooks (Office Open XML, ``.xlsx``) from executors.

One workbook per key value. Sheets are generated in parallel, one task per (workbook,
sheet), so a key holding a large share of the rows spreads over many tasks; each
workbook's container is then written around its compressed sheets.
"""

from __future__ import annotations

import datetime as _dt
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from caudal.operators.numbering import number_within_groups
from caudal.sinks.files import atomic_output, filesystem, join_path, remove_tree
from caudal.sinks.ziparts import DeflateSink, Member, deflated, write_zip

MAX_SHEET_ROWS = 1_048_576  # rows per worksheet, header row included

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_EPOCH = _dt.datetime(1899, 12, 30)

# Characters XML 1.0 cannot carry are written as _xHHHH_; a literal "_x" that would read as
# such an escape is itself escaped as _x005F_.
_NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")


def _cell_text(value: str) -> str:
    value = _NOT_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", value)
    return escape(value, {"\r": "&#13;", "\n": "&#10;", "\t": "&#9;"})


def column_letter(index: int) -> str:
    """Column name of a 0-based index: 0 -> A, 25 -> Z, 26 -> AA."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _serial(ts: _dt.datetime) -> float:
    ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
    delta = ts - _EPOCH
    return delta.days + (delta.seconds + delta.microseconds / 1e6) / 86400.0


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, _dt.datetime):
        return f'<c r="{ref}" s="1"><v>{_serial(value)!r}</v></c>'
    if isinstance(value, _dt.date):
        return f'<c r="{ref}" s="2"><v>{(value - _EPOCH.date()).days}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return ""
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, Decimal):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = value.decode("utf-8", "replace") if isinstance(value, bytes) else str(value)
    space = ' xml:space="preserve"' if text != text.strip() or "\n" in text else ""
    return f'<c r="{ref}" t="inlineStr"><is><t{space}>{_cell_text(text)}</t></is></c>'


def _row_xml(r: int, values: Sequence) -> str:
    cells = "".join(_cell(f"{column_letter(i)}{r}", v) for i, v in enumerate(values))
    return f'<row r="{r}">{cells}</row>'


_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yy"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    "</cellXfs></styleSheet>"
)


def _static_parts(sheet_names: Sequence[str]) -> list[tuple[str, str]]:
    n = len(sheet_names)
    return [
        (
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
            + "".join(
                f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                for i in range(1, n + 1)
            )
            + "</Types>",
        ),
        (
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{_PKG_REL_NS}">'
            f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        ),
        (
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}"><sheets>'
            + "".join(
                f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
                for i, name in enumerate(sheet_names, 1)
            )
            + "</sheets></workbook>",
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{_PKG_REL_NS}">'
            + "".join(
                f'<Relationship Id="rId{i}" Type="{_REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                for i in range(1, n + 1)
            )
            + f'<Relationship Id="rId{n + 1}" Type="{_REL_NS}/styles" Target="styles.xml"/>'
            "</Relationships>",
        ),
        ("xl/styles.xml", _STYLES),
    ]


_SHEET_HEAD = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
).encode()
_SHEET_TAIL = b"</sheetData></worksheet>"


def _key_runs(keys: list) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal consecutive values."""
    start = 0
    while start < len(keys):
        end = start
        while end < len(keys) and keys[end] == keys[start]:
            end += 1
        yield start, end
        start = end


def write_workbooks(
    df: DataFrame,
    folder: str,
    key: str,
    file_name: str = "{key}.xlsx",
    sheet_name: str = "Sheet1",
    max_rows: int = MAX_SHEET_ROWS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write one workbook per value of ``key`` into ``folder`` and return one row per
    workbook: (key, ROW_COUNT, SHEETS, PATH).

    The first sheet is ``sheet_name``; each sheet's first row holds the names of
    ``columns`` (default: all of ``df``'s columns) and there is no index column. A workbook
    continues on further sheets (``<sheet_name>_2``, ...) once one holds ``max_rows`` rows.
    Timestamps are shown as dd/mm/yy and stored to the millisecond.

    Rows are numbered within their workbook without gathering it (``number_within_groups``,
    which depends only on row contents). Sheets are then generated in
    parallel, one task per (workbook, sheet), as compressed parts; a second step writes each
    workbook's container around its parts, copying their bytes. Files appear atomically;
    the parts are removed once every workbook is written.
    """
    spark = df.sparkSession
    columns = list(columns) if columns is not None else df.columns
    key_field = df.schema[key]
    body_rows = max_rows - 1
    run = uuid.uuid4().hex[:12]
    parts_folder = join_path(folder, f"_parts-{run}")
    numbered = number_within_groups(df.withColumn("__key", F.col(key)), ["__key"], "__row")
    numbered = numbered.withColumn(
        "__sheet", (F.floor((F.col("__row") - 1) / body_rows) + 1).cast("int")
    )
    key_arrow = to_arrow_type(key_field.dataType)
    part_schema = pa.schema(
        [("__key", key_arrow), ("__sheet", pa.int32()), ("part", pa.string()), ("crc", pa.int64()),
         ("csize", pa.int64()), ("usize", pa.int64()), ("rows", pa.int64())]
    )
    part_ddl = (
        f"__key {key_field.dataType.simpleString()}, __sheet int, part string, crc bigint, "
        "csize bigint, usize bigint, rows bigint"
    )

    def sheet_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {"id": None, "out": None, "sink": None, "rows": 0, "path": None}
        done = []

        def finish():
            if state["sink"] is not None:
                state["sink"].write(_SHEET_TAIL)
                state["sink"].finish()
                state["out"].close()
                k, n = state["id"]
                sink = state["sink"]
                done.append((k, n, state["path"], sink.crc, sink.compressed, sink.size, state["rows"]))
                state["sink"] = None

        for batch in batches:
            keys = batch.column("__key").to_pylist()
            sheets = batch.column("__sheet").to_pylist()
            numbers = batch.column("__row").to_pylist()
            rows = list(zip(*[batch.column(c).to_pylist() for c in columns]))
            ids = list(zip(keys, sheets))
            for start, end in _key_runs(ids):
                if state["sink"] is None or ids[start] != state["id"]:
                    finish()
                    state["id"] = ids[start]
                    state["path"] = join_path(parts_folder, f"{uuid.uuid4().hex}.part")
                    state["out"] = atomic_output(state["path"])
                    state["sink"] = DeflateSink(state["out"])
                    state["sink"].write(_SHEET_HEAD + _row_xml(1, columns).encode())
                    state["rows"] = 0
                chunk = "".join(
                    _row_xml((numbers[i] - 1) % body_rows + 2, rows[i]) for i in range(start, end)
                )
                state["sink"].write(chunk.encode())
                state["rows"] += end - start
            if done:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(part_schema.names, d)) for d in done], schema=part_schema
                )
                done.clear()
        finish()
        if done:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(part_schema.names, d)) for d in done], schema=part_schema
            )

    parts = (
        numbered.repartition("__key", "__sheet")
        .sortWithinPartitions("__key", "__sheet", "__row")
        .mapInArrow(sheet_parts, part_ddl)
    )
    out_schema = pa.schema(
        [(key, key_arrow), ("ROW_COUNT", pa.int64()), ("SHEETS", pa.int32()), ("PATH", pa.string())]
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        rows.sort(key=lambda r: (r["__key"], r["__sheet"]))
        written = []
        for start, end in _key_runs([r["__key"] for r in rows]):
            k = rows[start]["__key"]
            sheets = rows[start:end]
            names = [sheet_name if i == 1 else f"{sheet_name}_{i}" for i in range(1, len(sheets) + 1)]
            members = [deflated(n, t.encode()) for n, t in _static_parts(names)]
            for i, p in enumerate(sheets, 1):
                members.append(
                    Member(f"xl/worksheets/sheet{i}.xml", p["crc"], p["csize"], p["usize"],
                           lambda path=p["part"]: _read_chunks(path))
                )
            path = join_path(folder, file_name.format(key=k))
            with atomic_output(path) as out:
                write_zip(out, members)
            written.append({key: k, "ROW_COUNT": sum(p["rows"] for p in sheets),
                            "SHEETS": len(sheets), "PATH": path})
        if written:
            yield pa.RecordBatch.from_pylist(written, schema=out_schema)

    summary = parts.repartition("__key").mapInArrow(
        assemble, f"{key} {key_field.dataType.simpleString()}, ROW_COUNT bigint, SHEETS int, PATH string"
    )
    summary_folder = join_path(folder, f"_summary-{run}")
    summary.write.parquet(summary_folder)
    remove_tree(parts_folder)
    return spark.read.parquet(summary_folder)


def _read_chunks(path: str, size: int = 1 << 20) -> Iterator[bytes]:
    fs_, inner = filesystem(path)
    with fs_.open_input_stream(inner) as f:
        while True:
            data = f.read(size)
            if not data:
                break
            yield data
