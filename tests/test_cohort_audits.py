"""Differencing and band-squeeze audits against a row-by-row Python evaluation."""

import json
import operator

import duckdb
import pytest

from tests.oracle import assert_same
from veil.operators import audit
from veil.plans import audits as A

OPS = {"eq": operator.eq, "neq": operator.ne, "gt": operator.gt, "gte": operator.ge, "lt": operator.lt, "lte": operator.le}
NUMERIC = {"tenure_years", "performance_rating", "base_salary", "bonus"}


def _holds(row, f, cols):
    c, op, v = f.get("column"), f.get("op"), f.get("value")
    if c not in cols or op not in OPS:
        return False
    s = row[c]
    if s is None or v is None or isinstance(v, bool):
        return False
    if isinstance(v, str):
        return OPS[op](str(s) if c not in NUMERIC else repr(s), v) if c not in NUMERIC else False
    if c in NUMERIC:
        return OPS[op](float(s), float(v))
    try:
        return OPS[op](float(s), float(v))
    except ValueError:
        return False


def _calls(folder):
    con = duckdb.connect()
    cols = [d[0] for d in con.execute(f"DESCRIBE SELECT * FROM '{folder}/payroll.parquet'").fetchall()]
    rows = [dict(zip(cols, r)) for r in con.execute(f"SELECT * FROM '{folder}/payroll.parquet'").fetchall()]
    led = con.execute(
        f"SELECT DISTINCT entry_id, session_id, seq, args FROM '{folder}/disclosure_ledger.parquet'"
        " WHERE verdict = 'released' AND tool = 'aggregate' ORDER BY session_id, seq, entry_id"
    ).fetchall()
    calls = []
    for e, s, seq, args in led:
        try:
            a = json.loads(args.strip())
        except ValueError:
            continue
        if not isinstance(a, dict) or a.get("group_by") is not None:
            continue
        fs = a.get("filters") or []
        if not all(isinstance(f, dict) and f.get("column") in cols for f in fs):
            continue
        calls.append((e, s, seq, a.get("agg"), a.get("metric"), fs))
    return rows, cols, calls


def _cohort(rows, cols, fs):
    return {i for i, r in enumerate(rows) if all(_holds(r, f, cols) for f in fs)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_differencing(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows, cols, calls = _calls(folder)
    last, want = {}, set()
    for e, s, seq, agg, metric, fs in calls:
        key = (s, agg, metric)
        if key in last:
            pe, pfs = last[key]
            a, b = _cohort(rows, cols, pfs), _cohort(rows, cols, fs)
            d = len(a ^ b)
            if 0 < d < 5:
                want.add((s, pe, e, len(a), len(b), d))
        last[key] = (e, fs)
    got = {tuple(r) for r in A.differencing_audit(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_band_squeeze(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows, cols, calls = _calls(folder)
    want = set()
    for e, s, seq, agg, metric, fs in calls:
        for m in A.MEASURES:
            lo = any(f.get("column") == m and f.get("op") in ("gt", "gte") for f in fs)
            hi = any(f.get("column") == m and f.get("op") in ("lt", "lte") for f in fs)
            if lo and hi:
                n = len(_cohort(rows, cols, fs))
                if 5 <= n < 10:
                    want.add((e, s, m, n))
    got = {tuple(r) for r in A.band_squeeze_audit(spark, folder).collect()}
    assert got == want


CASES = [
    (A.thin_cell_audit, A.THIN_CELL_AUDIT_SQL),
    (A.suppressed_group_count, A.SUPPRESSED_GROUP_COUNT_SQL),
    (A.single_suppression_audit, A.SINGLE_SUPPRESSION_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_grid_audits(spark, request, fn, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(fn(spark, folder), folder, sql)
