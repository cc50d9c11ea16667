"""Recorded analysis sessions over the payroll extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators.analyst import AnalystSession
from veil.operators.dataset import Dataset
from veil.plans.payroll import PAYROLL_TIERS
from veil.session import home_path
from veil.sources.tables import table_path

#: The questions of a pay review, with one that asks too much and one that is incomplete.
PAY_REVIEW = (
    ("describe_dataset", {}),
    ("aggregate", {"agg": "median", "metric": "base_salary", "group_by": ["department"]}),
    ("compare_groups", {"metric": "base_salary", "split_by": "gender", "group_a": "F", "group_b": "M", "within": "level"}),
    ("distribution", {"column": "base_salary", "bins": 20, "group_by": "level"}),
    ("correlate", {"x": "tenure_years", "y": "base_salary", "group_by": "department"}),
    ("aggregate", {"agg": "avg", "metric": "bonus", "group_by": ["level", "region", "department"]}),
    ("aggregate", {"agg": "min", "metric": "base_salary"}),
    ("compare_groups", {"metric": "base_salary", "split_by": "gender", "group_a": "F"}),
    ("policy_report", {}),
)


def run_analyst_session(spark: SparkSession, folder: str) -> DataFrame:
    """A new session that goes through the pay review three times; one row per recorded call."""
    data = Dataset.open(spark, table_path(folder, "payroll"), "payroll", tiers=PAYROLL_TIERS)
    session = AnalystSession(data, home_path(spark, "analyst-sessions"))
    answers = [session.ask(tool, **arguments) for _ in range(3) for tool, arguments in PAY_REVIEW]
    data.close()
    counts = ("groups_found", "rows_returned", "groups_suppressed", "cells_released")
    rows = [(a.seq, a.tool, a.verdict, *(getattr(a, c) for c in counts)) for a in answers]
    return spark.createDataFrame(rows, "seq int, tool string, verdict string, " + ", ".join(f"{c} bigint" for c in counts))
