"""Recorded sessions: budget, refusals, cut answers and resuming, over a small payroll invented for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from veil.operators.analyst import AnalystSession, read_entries
from veil.operators.dataset import Dataset
from veil.plans.payroll import AVG_BONUS_BY_LEVEL_REGION_DEPARTMENT_SQL, PAYROLL_TIERS
from veil.plans.sessions import run_analyst_session
from veil.session import work_path


@pytest.fixture(scope="module")
def data(spark):
    teams = spark.range(1500).select(
        F.concat(F.lit("team "), F.col("id") % 250).alias("team"), (F.col("id") % 3).cast("string").alias("site"), (F.col("id") * 7 % 1000).alias("pay"), F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 9).cast("int")).alias("since")
    )
    found = Dataset.open(spark, teams, "teams", tiers={"team": "quasi", "site": "quasi", "pay": "sensitive", "since": "safe"})
    yield found
    found.close()


def test_calls_are_recorded_before_they_are_answered(spark, data):
    home = work_path(spark, "analyst-test")
    session = AnalystSession(data, home)
    first = session.ask("aggregate", agg="median", metric="pay", group_by=["site"])
    refused = session.ask("aggregate", agg="max", metric="pay")
    entries = read_entries(spark, home).orderBy("seq").collect()
    assert [e.returned for e in entries] == [first.text, refused.text]
    assert [(e.verdict, e.cells_released) for e in entries] == [("released", 9), ("blocked", 0)]
    assert json.loads(entries[0].args) == {"agg": "median", "metric": "pay", "group_by": ["site"]}
    rows = json.loads(first.text.partition("\n\n")[2])
    assert len(rows) == 3 and entries[0].bytes_released == len(json.dumps(rows, separators=(",", ":")))
    notes = spark.read.parquet(f"{home}/sessions").collect()
    assert [(n.session_id, n.dataset_name, n.rows_ingested) for n in notes] == [(session.session_id, "teams", 1500)]


def test_budget_closes_a_session_even_when_it_is_resumed(spark, data):
    home = work_path(spark, "analyst-test")
    session = AnalystSession(data, home, budget=10)
    question = {"agg": "avg", "metric": "pay", "group_by": "site"}
    assert [session.ask("aggregate", **question).verdict for _ in range(3)] == ["released", "released", "blocked"]
    again = AnalystSession(data, home, session.session_id, budget=10)
    stopped = again.ask("aggregate", **question)
    assert (stopped.seq, stopped.verdict) == (4, "blocked") and "18 values" in stopped.text
    report = json.loads(again.ask("policy_report").text.partition("\n\n")[2])
    assert (report["calls"], report["calls_blocked"], report["cells_released"], report["budget_remaining"]) == (4, 2, 18, -8)
    assert AnalystSession(data, home, budget=10).ask("aggregate", **question).verdict == "released"


def test_refusals_say_what_is_missing_and_cut_answers_how_many_there_were(spark, data):
    session = AnalystSession(data, work_path(spark, "analyst-test"))
    assert '"group_b"' in session.ask("compare_groups", metric="pay", split_by="site", group_a="0").text
    assert '"metric"' in session.ask("aggregate", agg="avg").text
    assert "aggregate" in session.ask("drop_table").text
    assert session.ask("aggregate", agg="count", colour="red").verdict == "blocked"
    assert "2026-02-30" in session.ask("aggregate", agg="count", filters=[{"column": "since", "op": "gt", "value": "2026-02-30"}]).text
    assert session.ask("aggregate", agg="count", filters=[{"column": "since", "op": "gt", "value": "2026-01-03"}]).verdict == "released"
    cut = session.ask("list_group_values", column="team")
    assert (cut.groups_found, cut.rows_returned) == (250, 200) and "200 of 250" in cut.text


def test_pay_review(spark, sf001):
    rows = run_analyst_session(spark, sf001).collect()
    assert [r.seq for r in rows] == [*range(1, 28)]
    cells = 0
    for r in rows:
        always = r.seq % 9 in (7, 8)
        asks = r.seq % 9 in (2, 3, 4, 5, 6)
        assert (r.verdict == "blocked") == (always or (asks and cells >= 2000))
        cells += r.cells_released
    found = len(duck(os.path.join(sf001), AVG_BONUS_BY_LEVEL_REGION_DEPARTMENT_SQL))
    assert rows[5].groups_found == found and rows[5].rows_returned == min(found, 200)
    assert set(PAYROLL_TIERS) >= {"base_salary", "bonus"}
