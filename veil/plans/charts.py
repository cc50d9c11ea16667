"""Chart frames over released guarded results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import chart
from veil.plans import payroll as P


def chart_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart frame of the released median salary per department."""
    return chart.chart_frame(P.median_salary_by_department(spark, folder), "department", "value", None, "bar")


CHART_FRAME_SQL = f"""WITH m AS ({P.MEDIAN_SALARY_BY_DEPARTMENT_SQL})
SELECT CAST(department AS VARCHAR) AS x, value AS y, CAST(NULL AS VARCHAR) AS series, 'bar' AS kind
FROM m WHERE value IS NOT NULL AND isfinite(value)"""


def chart_bar_width(spark: SparkSession, folder: str) -> DataFrame:
    """Bar width for drawing the released base salary histogram."""
    return chart.bar_width(P.salary_histogram(spark, folder))


CHART_BAR_WIDTH_SQL = f"""WITH h AS ({P.SALARY_HISTOGRAM_SQL}), d AS (SELECT DISTINCT bin_start FROM h),
o AS (SELECT bin_start, row_number() OVER (ORDER BY bin_start) AS rn FROM d)
SELECT coalesce(max(bin_start) FILTER (WHERE rn = 2) - max(bin_start) FILTER (WHERE rn = 1), 1.0) AS width FROM o"""


def chart_category_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Category axis of the capped four-key counts: departments in order of first appearance."""
    rows = P.count_by_four_keys_capped(spark, folder)
    order = [F.col("value").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ("department", "level", "region", "gender")]
    return chart.category_domain(rows, "department", order)


CHART_CATEGORY_DOMAIN_SQL = f"""WITH c AS ({P.COUNT_BY_FOUR_KEYS_CAPPED_SQL}),
n AS (SELECT department, row_number() OVER (ORDER BY value DESC NULLS LAST, department ASC NULLS LAST,
        level ASC NULLS LAST, region ASC NULLS LAST, gender ASC NULLS LAST) AS rn FROM c),
f AS (SELECT department, min(rn) AS first FROM n GROUP BY department)
SELECT department, CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS position FROM f"""
