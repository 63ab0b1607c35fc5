"""Jobs without reference SQL, checked against plain-Python versions over whole tables."""

import io
import math
import os
import unicodedata
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from caudal.plans import donations, files, quality, scripts, spending, transmissions
from tests.conftest import DATA

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(DATA, f))]


def _table(folder, name):
    return pq.read_table(os.path.join(DATA, folder, f"{name}.parquet")).to_pylist()


def _rank_ok(values, q, estimate, n):
    """The estimate lies between two values whose ranks are within 1% of ceil(q * N)."""
    s = sorted(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in s if v < estimate) + 1
    hi = sum(1 for v in s if v <= estimate)
    return lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_within_rank_error(spark, folder):
    rows = _table(folder, "daily_spending")
    groups = defaultdict(list)
    for r in rows:
        if r["MONTO_DEVENGADO"] is not None:
            groups[r["GENERICA"]].append(r["MONTO_DEVENGADO"])
    got = spending.spending_amount_quantiles(spark, os.path.join(DATA, folder)).collect()
    assert {r.GENERICA for r in got} == set(groups)
    for r in got:
        vals = groups[r.GENERICA]
        assert r.N == len(vals)
        for q, est in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75), (0.95, r.P95)):
            assert _rank_ok(vals, q, est, len(vals))


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for r in _table(folder, "transmission_log"):
        if r["i_trans_anno"] is not None and r["dt_generacion_fecha"] and r["dt_proceso_inicio"]:
            d = (r["dt_proceso_inicio"] - r["dt_generacion_fecha"]).total_seconds()
            groups[r["i_trans_anno"]].append(d)
    got = transmissions.transmission_delay_quantiles(spark, os.path.join(DATA, folder)).collect()
    assert {r.TRANS_ANNO for r in got} == set(groups)
    for r in got:
        vals = groups[r.TRANS_ANNO]
        assert r.N == len(vals)
        for q, est in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert _rank_ok(vals, q, est, len(vals))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_projects_within_bound(spark, folder):
    rows = _table(folder, "daily_spending")
    counts, projects = defaultdict(int), defaultdict(set)
    for r in rows:
        counts[r["SEC_EJEC"]] += 1
        if r["COD_UNICO"] is not None:
            projects[r["SEC_EJEC"]].add(r["COD_UNICO"])
    got = spending.approx_projects_per_unit(spark, os.path.join(DATA, folder)).collect()
    assert len(got) == len(counts)
    for r in got:
        exact = len(projects[r.SEC_EJEC])
        assert r.FILAS == counts[r.SEC_EJEC]
        assert abs(r.PROYECTOS_APROX - exact) <= max(0.05 * exact, 1)


def _sql_type(values, kind):
    present = [v for v in values if v is not None]
    if kind == "text":
        return "VARCHAR(%d)" % max([len(v) for v in present] + [1])
    if not present:
        return None
    if kind == "int":
        return "BIGINT"
    if kind == "float":
        return "DOUBLE"
    if kind == "ts":
        return "TIMESTAMP_NTZ" if any(v.time() != v.time().min for v in present) else "DATE"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_type_profile_against_python(spark, folder):
    got = {(r.TABLE_NAME, r.COLUMN_NAME): r for r in quality.profile_column_types(spark, os.path.join(DATA, folder)).collect()}
    for table in quality.PROFILED_TABLES:
        t = pq.read_table(os.path.join(DATA, folder, f"{table}.parquet"))
        for pos, field in enumerate(t.schema, 1):
            values = t.column(field.name).to_pylist()
            kind = ("text" if str(field.type) == "string" else "int" if "int" in str(field.type)
                    else "float" if str(field.type) == "double" else "ts" if "timestamp" in str(field.type) else "other")
            r = got[(table, field.name)]
            assert r.POSITION == pos and r.NULLS == sum(v is None for v in values)
            expected = _sql_type(values, kind)
            if expected:
                assert r.SQL_TYPE == expected, (table, field.name)
            if kind == "text":
                present = [v for v in values if v is not None]
                assert r.MAX_CHARS == (max(map(len, present)) if present else None)
                assert r.MAX_BYTES == (max(len(v.encode()) for v in present) if present else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_defects_against_python(spark, folder):
    got = {(r.TABLE_NAME, r.COLUMN_NAME): r for r in quality.text_defect_profile(spark, os.path.join(DATA, folder)).collect()}
    for table in ("daily_spending", "investment_projects", "execution_history"):
        t = pq.read_table(os.path.join(DATA, folder, f"{table}.parquet"))
        for field in t.schema:
            if str(field.type) != "string":
                continue
            vals = [v for v in t.column(field.name).to_pylist() if v is not None]
            r = got[(table, field.name)]
            assert (r.NON_NULL, r.WITH_LF, r.WITH_CR, r.WITH_PIPE, r.PADDED, r.NON_ASCII) == (
                len(vals), sum("\n" in v for v in vals), sum("\r" in v for v in vals),
                sum("|" in v for v in vals), sum(v[:1] == " " or v[-1:] == " " for v in vals),
                sum(any(ord(c) > 127 for c in v) for v in vals),
            )


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_statistics_against_python(spark, folder):
    t = pq.read_table(os.path.join(DATA, folder, "daily_spending.parquet"))
    got = {r.COLUMN_NAME: r for r in quality.table_statistics(spark, os.path.join(DATA, folder)).collect()}
    for field in t.schema:
        vals = t.column(field.name).to_pylist()
        present = [v for v in vals if v is not None]
        r = got[field.name]
        assert (r.ROWS, r.NULLS, r.DISTINCT_VALUES) == (len(vals), len(vals) - len(present), len(set(present)))
        if str(field.type) == "string" and present:
            assert (r.MIN_VALUE, r.MAX_VALUE) == (min(present), max(present))
        if "int" in str(field.type) and present:
            assert (int(r.MIN_VALUE), int(r.MAX_VALUE)) == (min(present), max(present))


def _parse(text):
    """A second, character-by-character reading of delimited text (unquoted NA is None)."""
    header_end = text.find("\n")
    head = text if header_end < 0 else text[:header_end]
    sep = next((s for s in ",;|" if s in head), ",")
    records, fields, buf, quoted, in_q, i = [], [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_q:
            if ch == '"' and text[i + 1 : i + 2] == '"':
                buf.append('"'); i += 2; continue
            if ch == '"':
                in_q = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            in_q = quoted = True
        elif ch == sep or ch == "\n" or (ch == "\r" and text[i + 1 : i + 2] == "\n"):
            v = "".join(buf)
            fields.append(None if v == "NA" and not quoted else v)
            buf, quoted = [], False
            if ch != sep:
                if ch == "\r":
                    i += 1
                if fields != [""]:
                    records.append(fields)
                fields = []
        else:
            buf.append(ch)
        i += 1
    if buf or fields:
        v = "".join(buf)
        fields.append(None if v == "NA" and not quoted else v)
        if fields != [""]:
            records.append(fields)
    return records


def _number(v, kind):
    if v is None:
        return None
    v = v.strip(" ")
    try:
        return int(v) if kind == "int" else float(v)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_scan_against_python(spark, folder):
    expected = []
    for r in _table(folder, "file_drops"):
        if not r["path"].lower().endswith(".csv") or not r["content"]:
            continue
        recs = _parse(r["content"].decode("utf-8"))
        header = recs[0]
        for no, rec in enumerate(recs[1:], 1):
            get = lambda n: rec[header.index(n)] if n in header and header.index(n) < len(rec) else None
            expected.append((r["path"], no, _number(get("ANO_EJE"), "int"), _number(get("SEC_EJEC"), "int"),
                             get("META_NOMBRE"), _number(get("MONTO_DEVENGADO"), "float")))
    got = [(r.PATH, r.RECORD_NO, r.ANO_EJE, r.SEC_EJEC, r.META_NOMBRE, r.MONTO_DEVENGADO)
           for r in files.csv_scan(spark, os.path.join(DATA, folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_jobs_against_python(spark, folder):
    members, errors, records = {}, set(), 0
    for r in _table(folder, "file_drops"):
        p = r["path"].lower()
        if not (p.endswith(".zip") or p.endswith(".rar")):
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                found = {i.filename: z.read(i) for i in z.infolist() if not i.is_dir()}
        except Exception:
            errors.add((r["path"], r["modified_at"]))
            continue
        for name, data in found.items():
            members[(r["path"], r["modified_at"], name)] = data
            records += len(_parse(data.decode("utf-8"))) - 1
    got = files.archive_expand(spark, os.path.join(DATA, folder)).collect()
    assert {(r.ARCHIVE_PATH, r.ARCHIVE_MODIFIED, r.MEMBER): bytes(r.CONTENT) for r in got if r.ERROR is None} == members
    assert {(r.ARCHIVE_PATH, r.ARCHIVE_MODIFIED) for r in got if r.ERROR is not None} == errors
    assert files.archive_raw_load(spark, os.path.join(DATA, folder)).count() == records


def _clean(v):
    v = None if v is None else v.strip(" ")
    return v or None


@pytest.mark.parametrize("folder", FOLDERS)
def test_donation_typing_against_python(spark, folder):
    import datetime as dt
    import re

    records = {(r.PATH, r.ROW_INDEX): r for r in donations.sheet_records(spark, os.path.join(DATA, folder)).collect()}
    got = {(r.PATH, r.ROW_INDEX): r for r in donations.donation_sheet_load(spark, os.path.join(DATA, folder)).collect()}
    assert set(got) == set(records)
    for key, rec in records.items():
        f = _clean(rec.FECHA)
        if f and re.fullmatch(r"\d{2}/\d{2}/\d{4}", f):
            try:
                fecha = dt.datetime.strptime(f, "%d/%m/%Y").date()
            except ValueError:
                fecha = None
        elif f and f.isdigit():
            fecha = dt.date(1899, 12, 30) + dt.timedelta(days=int(f))
        else:
            fecha = None
        g = got[key]
        assert g.FECHA == fecha and g.DONANTE == _clean(rec.DONANTE)
        for name in ("ENTIDAD", "CANTIDAD"):
            v = _clean(getattr(rec, name))
            try:
                x = float(v) if v is not None else None
                want = int(x) if x is not None and x == int(x) else None
            except (ValueError, OverflowError):
                want = None
            assert getattr(g, name) == want


def test_script_run_logs_failure_and_continues(spark):
    log = sorted(scripts.sql_script_run(spark, os.path.join(DATA, "sf0.001")).collect(), key=lambda r: r.STATEMENT_NO)
    assert [r.STATUS for r in log] == ["OK", "OK", "ERROR", "OK", "OK"]
    assert "resumen_inexistente" in log[2].ERROR


def test_statement_splitter():
    from caudal.plans.scripts import split_statements

    text = "select ';' as a; -- c;\n select \"x;\" /* ; */ ;; select `a;b` from t"
    assert split_statements(text) == ["select ';' as a", 'select "x;"', "select `a;b` from t"]


def test_normalization_agrees_with_decomposition():
    assert unicodedata.normalize("NFD", "Ñ")[0] == "N"


@pytest.mark.parametrize("folder", FOLDERS)
def test_operator_file_parse_accounts_for_every_record(spark, folder):
    good, bad_files = defaultdict(int), set()
    for r in _table(folder, "file_drops"):
        p = r["path"].lower()
        sources = []
        if p.endswith(".csv"):
            sources = [(None, r["content"])]
        elif p.endswith(".zip") or p.endswith(".rar"):
            try:
                with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                    sources = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
            except Exception:
                bad_files.add((r["path"], r["modified_at"]))
        for member, data in sources:
            recs = _parse(data.decode("utf-8")) if data else []
            if recs:
                good[(r["path"], r["modified_at"], member)] += sum(len(x) == len(recs[0]) for x in recs[1:])
    got = files.operator_files_parse(spark, os.path.join(DATA, folder)).collect()
    parsed = {(r.PATH, r.MODIFIED_AT, r.MEMBER): r.RECORDS for r in got if r.RECORDS}
    assert parsed == {k: v for k, v in good.items() if v}
    failed = {(r.PATH, r.MODIFIED_AT) for r in got if r.MEMBER is None and r.FIRST_ERROR and not r.RECORDS}
    assert bad_files <= failed


def test_donation_flags_follow_the_rule(spark):
    source = os.path.join(DATA, "sf0.01")
    typed = {(os.path.basename(r.PATH)[: -len(".xlsx")], r.ROW_INDEX): r
             for r in donations.donation_sheet_load(spark, source).collect()}
    flagged = donations.donation_workbook_flag(spark, source).collect()
    assert len(flagged) == len(typed)
    by_values = defaultdict(list)
    for r in typed.values():
        incomplete = None in (r.FECHA, r.ENTIDAD, r.CANTIDAD, r.VALOR_SOLES)
        flag = "REVISAR" if incomplete or r.VALOR_SOLES >= 10_000 else "OK"
        by_values[(os.path.basename(r.PATH)[: -len(".xlsx")], r.FECHA, r.ENTIDAD, r.CANTIDAD, r.VALOR_SOLES)].append(flag)
    for r in flagged:
        assert r.FLAG in by_values[(r.FILE, r.FECHA, r.ENTIDAD, r.CANTIDAD, r.VALOR_SOLES)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_nullable_type_profile_against_python(spark, folder):
    got = {(r.TABLE_NAME, r.COLUMN_NAME): r
           for r in quality.profile_column_types_nullable(spark, os.path.join(DATA, folder)).collect()}
    for table in quality.PROFILED_TABLES:
        t = pq.read_table(os.path.join(DATA, folder, f"{table}.parquet"))
        for field in t.schema:
            values = t.column(field.name).to_pylist()
            r = got[(table, field.name)]
            all_null = bool(values) and all(v is None for v in values)
            assert r.ALL_NULL == all_null and r.NULLS == sum(v is None for v in values)
            if all_null:
                assert r.SQL_TYPE == "VARCHAR(1)"
            elif "timestamp" in str(field.type):
                assert r.SQL_TYPE == "TIMESTAMP_NTZ"
