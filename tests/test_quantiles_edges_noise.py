"""Quantiles by rank, histogram edges that hide extremes, and noisy totals, over small rows made up for the test."""

import random

import numpy as np
import pytest

from tests.oracle import assert_same
from veil.operators.private import laplace, private_totals
from veil.operators.quantiles import exact_quantiles
from veil.plans import payroll, shared


@pytest.fixture
def many_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quantiles_equal_numpy(spark, many_tasks):
    rng = random.Random(4)
    rows = [(g, rng.choice([None, float("nan"), 7.0]) if rng.random() < 0.3 else rng.uniform(-50, 50)) for g in ("a", "b", None) for _ in range(400)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 2.0), ("none", None)]
    levels = {"low": 0.0, "p1": 0.013, "half": 0.5, "p75": 0.75, "high": 1.0}
    got = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], ["x"], levels).collect()
    assert {r.g for r in got} == {"a", "b", None, "one", "two"}
    for r in got:
        values = [v for g, v in rows if g == r.g and v is not None and v == v]
        assert r.n == len(values) and np.allclose([r[name] for name in levels], np.quantile(values, [*levels.values()]), atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_item_quartiles_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(shared.lineitem_measure_quartiles(spark, path), path, shared.LINEITEM_MEASURE_QUARTILES_SQL)


def test_noise_has_the_size_that_epsilon_asks_for():
    drawn = [laplace(3.0) for _ in range(20_000)]
    assert abs(np.mean(drawn)) < 0.2 and abs(np.mean(np.abs(drawn)) - 3) < 0.2


def test_each_person_counts_once_and_within_the_limit(spark):
    rows = [("p1", " m1", 50.0), ("p1", "IC1 ", 900.0), ("p1", "ic1", None), ("p2", "IC1", -5.0), ("p3", "M1", 70.0), ("p3", "boss", 70.0), (None, "M1", 70.0), ("p4", None, 1.0)]
    table = spark.createDataFrame(rows, "who string, level string, pay double")
    got = {r.level: r for r in private_totals(table, "who", {"level": ("IC1", "M1", "M2")}, "pay", 100, epsilon=1e9).collect()}
    assert {k: (round(r.people), round(r.total)) for k, r in got.items()} == {"IC1": (2, 100), "M1": (1, 70), "M2": (0, 0)}


def test_private_pay_is_near_the_truth_and_new_in_each_run(spark, sf001):
    totals = payroll.private_pay_totals(spark, sf001)
    first, again, other = totals.collect(), totals.collect(), payroll.private_pay_totals(spark, sf001).collect()
    key = lambda r: (r.level, r.gender)
    assert len(first) == 32 and sorted(first, key=key) == sorted(again, key=key) and {r.headcount for r in first}.isdisjoint(r.headcount for r in other)
    people = payroll.payroll(spark, sf001).select("employee_id").distinct().count()
    assert abs(sum(r.headcount for r in first) - people) < 0.1 * people + 100
