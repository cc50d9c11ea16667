"""Audit jobs over the payroll grid of quasi-identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import audit
from veil.plans.payroll import payroll

GRID = ["department", "level", "region", "gender"]


def thin_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every occupied department x level x region x gender cell holding fewer than 5 rows."""
    return audit.thin_cells(payroll(spark, folder), GRID)


THIN_CELL_AUDIT_SQL = (
    "SELECT department, level, region, gender, count(*) AS n FROM payroll"
    " GROUP BY ALL HAVING count(*) < 5"
)


def suppressed_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of department x level x region a count suppresses, and the rows they hold."""
    return audit.suppression_summary(payroll(spark, folder), ["department", "level", "region"])


SUPPRESSED_GROUP_COUNT_SQL = """WITH c AS (SELECT count(*) AS n FROM payroll GROUP BY department, level, region)
SELECT count(*) AS groups_total, count(*) FILTER (WHERE n < 5) AS groups_suppressed,
       CAST(coalesce(sum(n) FILTER (WHERE n < 5), 0) AS BIGINT) AS rows_suppressed FROM c"""


def single_suppression_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Suppressed department x level counts recoverable from the department total."""
    return audit.single_suppression(payroll(spark, folder), "department", "level")


SINGLE_SUPPRESSION_AUDIT_SQL = """WITH c AS (SELECT department, level, count(*) AS n FROM payroll GROUP BY ALL),
d AS (SELECT department, sum(n) AS total, count(*) FILTER (WHERE n < 5) AS thin FROM c GROUP BY ALL)
SELECT c.department, c.level, c.n FROM c JOIN d ON c.department IS NOT DISTINCT FROM d.department
WHERE d.total >= 5 AND d.thin = 1 AND c.n < 5"""


MEASURES = ("base_salary", "bonus", "performance_rating")


def differencing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive overall aggregates of a session whose cohorts differ by 1 to 4 payroll rows."""
    from veil.sources.tables import read_table

    return audit.differencing(read_table(spark, folder, "disclosure_ledger"), payroll(spark, folder))


def band_squeeze_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Released overall aggregates whose two-sided range on a measurement pins the cohort to 5..9 rows."""
    from veil.sources.tables import read_table

    return audit.band_squeeze(read_table(spark, folder, "disclosure_ledger"), payroll(spark, folder), MEASURES)
