"""Guarded questions over the payroll extract, as fixed specs.

Group keys are the stored strings (no trimming or case folding; NULL is its
own group) and every row counts, repeats included: cleaning the extract would
change who is counted, which is not the guard's call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.operators import guard
from veil.operators.private import private_totals
from veil.operators.publish import grouping_risks, headcount_table, pay_bands
from veil.sources.tables import read_table

# Tiers of the payroll columns as the guard enforces them on fixed questions.
PAYROLL_TIERS = {
    "employee_id": "identifier",
    "full_name": "identifier",
    "email": "identifier",
    "department": "quasi",
    "level": "quasi",
    "region": "quasi",
    "gender": "quasi",
    "tenure_years": "safe",
    "performance_rating": "sensitive",
    "base_salary": "sensitive",
    "bonus": "sensitive",
}
PAYROLL_CLASSES = {
    "tenure_years": "number",
    "performance_rating": "number",
    "base_salary": "number",
    "bonus": "number",
}
PAYROLL_POLICY = guard.Policy.of(
    (name, PAYROLL_CLASSES.get(name, "string"), tier) for name, tier in PAYROLL_TIERS.items()
)


def payroll(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payroll")


def _agg(spark, folder, agg, metric, group_by, **kw) -> DataFrame:
    return guard.aggregate(
        payroll(spark, folder), agg, metric, group_by, policy=PAYROLL_POLICY, observe=False, **kw
    ).rows


def _guarded_sql(key_cols: str, value_sql: str, metric: str | None, where: str = "", order: str = "") -> str:
    support = f" AND count({metric}) >= 5" if metric else ""
    keys = f"{key_cols}, " if key_cols else ""
    group = f" GROUP BY {key_cols}" if key_cols else ""
    return (
        f"SELECT {keys}CAST({value_sql} AS DOUBLE) AS value, count(*) AS n FROM payroll{where}"
        f"{group} HAVING count(*) >= 5{support}{order}"
    )


def count_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per department; departments under 5 rows withheld."""
    return _agg(spark, folder, "count", None, ["department"])


COUNT_BY_DEPARTMENT_SQL = _guarded_sql("department", "count(*)", None)


def avg_salary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base salary per level."""
    return _agg(spark, folder, "avg", "base_salary", ["level"])


AVG_SALARY_BY_LEVEL_SQL = _guarded_sql("level", "avg(base_salary)", "base_salary")


def sum_bonus_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total bonus per region (negative bonuses count as stored)."""
    return _agg(spark, folder, "sum", "bonus", ["region"])


SUM_BONUS_BY_REGION_SQL = _guarded_sql("region", "sum(bonus)", "bonus")


def median_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median base salary per department (linear interpolation)."""
    return _agg(spark, folder, "median", "base_salary", ["department"])


MEDIAN_SALARY_BY_DEPARTMENT_SQL = _guarded_sql("department", "quantile_cont(base_salary, 0.5)", "base_salary")


def lower_quartile_bonus_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """0.25 quantile of bonus per region."""
    return _agg(spark, folder, "p25", "bonus", ["region"])


LOWER_QUARTILE_BONUS_BY_REGION_SQL = _guarded_sql("region", "quantile_cont(bonus, 0.25)", "bonus")


def upper_quartile_bonus_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """0.75 quantile of bonus per region."""
    return _agg(spark, folder, "p75", "bonus", ["region"])


UPPER_QUARTILE_BONUS_BY_REGION_SQL = _guarded_sql("region", "quantile_cont(bonus, 0.75)", "bonus")


def stddev_rating_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of performance rating per department."""
    return _agg(spark, folder, "stddev", "performance_rating", ["department"])


STDDEV_RATING_BY_DEPARTMENT_SQL = _guarded_sql("department", "stddev_samp(performance_rating)", "performance_rating")


def min_tenure_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest tenure per level (tenure is not a personal measurement, so extremes are allowed)."""
    return _agg(spark, folder, "min", "tenure_years", ["level"])


MIN_TENURE_BY_LEVEL_SQL = _guarded_sql("level", "min(tenure_years)", "tenure_years")


def max_tenure_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Longest tenure per level."""
    return _agg(spark, folder, "max", "tenure_years", ["level"])


MAX_TENURE_BY_LEVEL_SQL = _guarded_sql("level", "max(tenure_years)", "tenure_years")


def avg_bonus_by_level_region_department(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bonus per level x region x department; top 200 by value when more are released."""
    return _agg(spark, folder, "avg", "bonus", ["level", "region", "department"], max_rows=guard.MAX_ROWS)


AVG_BONUS_BY_LEVEL_REGION_DEPARTMENT_SQL = _guarded_sql(
    "level, region, department",
    "avg(bonus)",
    "bonus",
    order=" ORDER BY value DESC NULLS LAST, level ASC NULLS LAST, region ASC NULLS LAST,"
    " department ASC NULLS LAST LIMIT 200",
)


def ungrouped_avg_salary_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """One mean salary over a filtered cohort; no row when the cohort is under 5."""
    return _agg(
        spark,
        folder,
        "avg",
        "base_salary",
        None,
        filters=[("tenure_years", "gte", 10), ("performance_rating", "gte", 4.5)],
    )


UNGROUPED_AVG_SALARY_FILTERED_SQL = _guarded_sql(
    "", "avg(base_salary)", "base_salary", where=" WHERE tenure_years >= 10 AND performance_rating >= 4.5"
)


def avg_salary_mixed_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per region under an ANDed mix of equality, inequality and range filters."""
    return _agg(
        spark,
        folder,
        "avg",
        "base_salary",
        ["region"],
        filters=[
            ("department", "eq", "Engineering"),
            ("level", "neq", "M3"),
            ("tenure_years", "gt", 1),
            ("tenure_years", "lte", 15),
            ("base_salary", "gte", 50000),
            ("base_salary", "lt", 400000),
        ],
    )


AVG_SALARY_MIXED_FILTERS_SQL = _guarded_sql(
    "region",
    "avg(base_salary)",
    "base_salary",
    where=" WHERE department = 'Engineering' AND level <> 'M3' AND tenure_years > 1 AND tenure_years <= 15"
    " AND base_salary >= 50000 AND base_salary < 400000",
)


def lowest_median_bonus_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three departments with the lowest median bonus after suppression."""
    return _agg(spark, folder, "median", "bonus", ["department"], sort="value_asc", limit=3)


LOWEST_MEDIAN_BONUS_TOP3_SQL = _guarded_sql(
    "department",
    "quantile_cont(bonus, 0.5)",
    "bonus",
    order=" ORDER BY value ASC NULLS LAST, department ASC NULLS LAST LIMIT 3",
)


def count_by_level_group_asc(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per level, ordered by the level value (NULL last)."""
    return _agg(spark, folder, "count", None, ["level"], sort="group_asc")


COUNT_BY_LEVEL_GROUP_ASC_SQL = _guarded_sql("level", "count(*)", None, order=" ORDER BY level ASC NULLS LAST")


def count_by_four_keys_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per department x level x region x gender, top 200 by count."""
    return _agg(spark, folder, "count", None, ["department", "level", "region", "gender"], max_rows=guard.MAX_ROWS)


COUNT_BY_FOUR_KEYS_CAPPED_SQL = _guarded_sql(
    "department, level, region, gender",
    "count(*)",
    None,
    order=" ORDER BY value DESC, department ASC NULLS LAST, level ASC NULLS LAST, region ASC NULLS LAST,"
    " gender ASC NULLS LAST LIMIT 200",
)


def group_values_department(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of department, most frequent first, thin values withheld."""
    return guard.group_values(payroll(spark, folder), "department", policy=PAYROLL_POLICY, observe=False).rows


GROUP_VALUES_DEPARTMENT_SQL = (
    "SELECT department AS value, count(*) AS n FROM payroll GROUP BY 1 HAVING count(*) >= 5"
    " ORDER BY n DESC, value ASC NULLS LAST LIMIT 200"
)


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of base salary, thin bins suppressed."""
    return guard.distribution(payroll(spark, folder), "base_salary", 10, policy=PAYROLL_POLICY, observe=False).rows


def _histogram_sql(column: str, bins: int, key: str | None = None, where: str = "") -> str:
    k = f"{key}, " if key else ""
    return f"""
WITH v AS (SELECT {k}CAST({column} AS DOUBLE) AS v FROM payroll WHERE {column} IS NOT NULL{where}),
b AS (SELECT min(v) AS lo, CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / {bins} ELSE 1.0 END AS w FROM v),
x AS (SELECT {k}least(CAST(floor((v - lo) / w) AS INTEGER), {bins - 1}) AS bucket, lo, w FROM v, b)
SELECT {k}bucket, lo + bucket * w AS bin_start, lo + bucket * w + w AS bin_end, count(*) AS n
FROM x GROUP BY {k}bucket, lo, w HAVING count(*) >= 5
"""


SALARY_HISTOGRAM_SQL = _histogram_sql("base_salary", 10)


def salary_histogram_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Base salary histogram per level on shared edges, 20 bins."""
    return guard.distribution(
        payroll(spark, folder), "base_salary", 20, "level", policy=PAYROLL_POLICY, observe=False
    ).rows


SALARY_HISTOGRAM_BY_LEVEL_SQL = _histogram_sql("base_salary", 20, "level")


def rating_histogram_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Performance rating histogram of the Sales department; bounds taken after the filter."""
    return guard.distribution(
        payroll(spark, folder),
        "performance_rating",
        5,
        filters=[("department", "eq", "Sales")],
        policy=PAYROLL_POLICY,
        observe=False,
    ).rows


RATING_HISTOGRAM_FILTERED_SQL = _histogram_sql("performance_rating", 5, where=" AND department = 'Sales'")


def correlate_tenure_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of tenure and base salary over all rows, k-guarded."""
    return guard.correlate(payroll(spark, folder), "tenure_years", "base_salary", policy=PAYROLL_POLICY, observe=False).rows


def _corr_sql(x: str, y: str, key: str | None, table: str = "payroll") -> str:
    k = f"{key}, " if key else ""
    group = f" GROUP BY {key}" if key else ""
    pair = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"SELECT {k}CASE WHEN var_pop(CASE WHEN {pair} THEN {x} END) = 0"
        f" OR var_pop(CASE WHEN {pair} THEN {y} END) = 0 THEN NULL ELSE corr({x}, {y}) END AS r,"
        f" count(*) AS n FROM {table}{group} HAVING count(*) >= 5 AND count(*) FILTER (WHERE {pair}) >= 5"
    )


CORRELATE_TENURE_SALARY_SQL = _corr_sql("tenure_years", "base_salary", None)


def correlate_tenure_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of tenure and base salary per department."""
    return guard.correlate(
        payroll(spark, folder), "tenure_years", "base_salary", "department", policy=PAYROLL_POLICY, observe=False
    ).rows


CORRELATE_TENURE_SALARY_BY_DEPARTMENT_SQL = _corr_sql("tenure_years", "base_salary", "department")


def pay_gap_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base salary of women vs men over the whole payroll, with gap and effect size."""
    return guard.compare_groups(
        payroll(spark, folder), "base_salary", "gender", "F", "M", policy=PAYROLL_POLICY, observe=False
    ).rows


def _compare_sql(metric: str, split: str, a: str, b: str, within: str | None, table: str = "payroll") -> str:
    k = f"{within}, " if within else ""
    group = f" GROUP BY {within}" if within else ""
    return f"""
WITH s AS (
  SELECT {k}count(*) FILTER (WHERE {split} = '{a}') AS n_a, count(*) FILTER (WHERE {split} = '{b}') AS n_b,
         avg(CASE WHEN {split} = '{a}' THEN {metric} END) AS mean_a, avg(CASE WHEN {split} = '{b}' THEN {metric} END) AS mean_b,
         count(CASE WHEN {split} = '{a}' THEN {metric} END) AS ma, count(CASE WHEN {split} = '{b}' THEN {metric} END) AS mb,
         stddev_samp({metric}) AS sd
  FROM {table}{group})
SELECT {k}n_a, n_b, CAST(mean_a AS DOUBLE) AS mean_a, CAST(mean_b AS DOUBLE) AS mean_b,
       round(mean_a - mean_b, 4) AS gap,
       CASE WHEN mean_b = 0 THEN NULL ELSE round((mean_a - mean_b) / mean_b * 100, 2) END AS gap_pct,
       CASE WHEN sd = 0 OR sd IS NULL THEN NULL ELSE round((mean_a - mean_b) / sd, 3) END AS effect_size
FROM s WHERE n_a >= 5 AND n_b >= 5 AND ma >= 5 AND mb >= 5
"""


PAY_GAP_BY_GENDER_SQL = _compare_sql("base_salary", "gender", "F", "M", None)


def pay_gap_by_gender_within_level(spark: SparkSession, folder: str) -> DataFrame:
    """Women vs men mean salary per level, each slice gated on both sides."""
    return guard.compare_groups(
        payroll(spark, folder), "base_salary", "gender", "F", "M", within="level", policy=PAYROLL_POLICY, observe=False
    ).rows


PAY_GAP_BY_GENDER_WITHIN_LEVEL_SQL = _compare_sql("base_salary", "gender", "F", "M", "level")


#: Values of the payroll's level and gender columns for which totals are published, and the most that one salary counts.
PUBLISHED_GROUPS = {"level": ("IC1", "IC2", "IC3", "IC4", "IC5", "M1", "M2", "M3"), "gender": ("F", "M", "Non-binary", "Undisclosed")}
SALARY_LIMIT = 500_000


def private_pay_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and total pay per level and gender with differential privacy, epsilon 1 in total."""
    totals = private_totals(payroll(spark, folder), "employee_id", PUBLISHED_GROUPS, "base_salary", SALARY_LIMIT, epsilon=1.0)
    return totals.withColumnsRenamed({"people": "headcount", "total": "total_pay"})


def publish_headcount_table(spark: SparkSession, folder: str) -> DataFrame:
    """Head counts per department and level with totals from which no thin count follows."""
    return headcount_table(payroll(spark, folder), "department", "level")


def grouping_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and rows that k would hide, for every combination of the columns one may group by."""
    return grouping_risks(payroll(spark, folder), ["department", "level", "region", "gender", "tenure_years"])


def publish_pay_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Pay bands per department and level that count everyone and hide the lowest and highest pay."""
    return pay_bands(payroll(spark, folder), ["department", "level"], "base_salary", 10_000)
