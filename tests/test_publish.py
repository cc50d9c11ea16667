"""Published tables against plain Python, and what the ledger tells about gaps and refusals."""

import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from veil.operators.publish import grouping_risks, headcount_table
from veil.plans import payroll


def rows_of(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/payroll.parquet").collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_headcounts_hide_just_enough(spark, folder):
    cells = defaultdict(Counter)
    for r in rows_of(spark, folder):
        cells[r["department"]][r["level"]] += 1
    want = set()
    for department, levels in cells.items():
        total = sum(levels.values())
        if total < 5 or set(levels.values()) == {1}:
            continue
        order = sorted(levels, key=lambda v: (levels[v], v is None, v or ""))
        hidden = [v for v in order if levels[v] < 5]
        enough = lambda: len(hidden) >= 2 and sum(levels[v] for v in hidden) >= 5 and {levels[v] for v in hidden} != {1}
        while hidden and not enough() and len(hidden) < len(order):
            hidden.append(order[len(hidden)])
        want |= {(department, v, total, None if v in hidden else n) for v, n in levels.items()}
    got = [tuple(r) for r in payroll.publish_headcount_table(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_bands_hold_everyone(spark, folder):
    pay = defaultdict(list)
    for r in rows_of(spark, folder):
        if r["base_salary"] is not None:
            pay[r["department"], r["level"]].append(r["base_salary"])
    want = set()
    for (department, level), values in pay.items():
        if len(values) < 5:
            continue
        bands, held = [], []
        for slot in sorted({v // 10_000 for v in values}):
            held += [v for v in values if v // 10_000 == slot]
            if len(held) >= 5:
                bands.append([(slot + 1) * 10_000, len(held)])
                held = []
        bands[-1][1] += len(held)
        for i, (edge, n) in enumerate(bands):
            want.add((department, level, i + 1, bands[i - 1][0] if i else None, edge if i < len(bands) - 1 else None, n))
    assert {tuple(r) for r in payroll.publish_pay_bands(spark, folder).collect()} == want


def test_risks_of_all_groupings(spark, folder):
    names, rows = ["department", "level", "region", "gender", "tenure_years"], rows_of(spark, folder)
    want = {}
    for size in range(1, 6):
        for columns in combinations(names, size):
            groups = Counter(tuple(r[c] for c in columns) for r in rows).values()
            want[",".join(columns)] = (len(groups), sum(n < 5 for n in groups), sum(n for n in groups if n < 5), sum(n == 1 for n in groups))
    assert {r.grouping: tuple(r)[1:] for r in payroll.grouping_risk_profile(spark, folder).collect()} == want


def test_empty_payroll(spark, folder):
    empty = spark.read.parquet(f"{folder}/payroll.parquet").limit(0)
    assert headcount_table(empty, "department", "level").collect() == []
    assert {tuple(r) for r in grouping_risks(empty, ["level", "gender"]).collect()} == {("level", 0, 0, 0, 0), ("gender", 0, 0, 0, 0), ("level,gender", 0, 0, 0, 0)}
