"""Guarded questions over the order, line-item and event tables.

These tables are graded by the same rules as any upload; the specs below fix
the tiers they rely on (order totals and extended prices are measurements,
priorities, statuses and flags are categories, user ids are identifiers), so
the answers do not change when a column's automatic grade drifts with scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import guard
from veil.operators.joined import Link, aggregate_people
from veil.operators.quantiles import exact_quantiles
from veil.plans.payroll import _compare_sql, _corr_sql
from veil.sources.tables import read_table

ORDERS_POLICY = guard.Policy.of(
    [
        ("o_orderkey", "number", "sensitive"),
        ("o_custkey", "number", "safe"),
        ("o_orderstatus", "string", "quasi"),
        ("o_totalprice", "number", "sensitive"),
        ("o_orderdate", "date", "safe"),
        ("o_orderpriority", "string", "quasi"),
    ]
)
LINEITEM_POLICY = guard.Policy.of(
    [
        ("l_quantity", "number", "quasi"),
        ("l_extendedprice", "number", "sensitive"),
        ("l_returnflag", "string", "quasi"),
        ("l_linestatus", "string", "quasi"),
    ]
)
REVENUE_POLICY = guard.Policy.of(
    [
        ("l_extendedprice", "number", "sensitive"),
        ("l_discount", "number", "quasi"),
        ("n_name", "string", "quasi"),
        ("c_mktsegment", "string", "quasi"),
    ]
)
EVENTS_POLICY = guard.Policy.of(
    [
        ("event_id", "number", "identifier"),
        ("user_id", "number", "identifier"),
        ("event_type", "string", "quasi"),
        ("value", "number", "sensitive"),
    ]
)


def orders_median_totalprice_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Median order total per order priority, k-guarded."""
    return guard.aggregate(
        read_table(spark, folder, "orders"),
        "median",
        "o_totalprice",
        ["o_orderpriority"],
        policy=ORDERS_POLICY,
        observe=False,
    ).rows


ORDERS_MEDIAN_TOTALPRICE_BY_PRIORITY_SQL = (
    "SELECT o_orderpriority, CAST(quantile_cont(o_totalprice, 0.5) AS DOUBLE) AS value, count(*) AS n"
    " FROM orders GROUP BY 1 HAVING count(*) >= 5 AND count(o_totalprice) >= 5"
)


def orders_totalprice_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of order totals, thin bins suppressed."""
    return guard.distribution(
        read_table(spark, folder, "orders"), "o_totalprice", 10, policy=ORDERS_POLICY, observe=False
    ).rows


ORDERS_TOTALPRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(o_totalprice AS DOUBLE) AS v FROM orders WHERE o_totalprice IS NOT NULL),
b AS (SELECT min(v) AS lo, CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / 10 ELSE 1.0 END AS w FROM v),
x AS (SELECT least(CAST(floor((v - lo) / w) AS INTEGER), 9) AS bucket, lo, w FROM v, b)
SELECT bucket, lo + bucket * w AS bin_start, lo + bucket * w + w AS bin_end, count(*) AS n
FROM x GROUP BY bucket, lo, w HAVING count(*) >= 5
"""


def lineitem_quantity_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of quantity and extended price per return flag."""
    return guard.correlate(
        read_table(spark, folder, "lineitem"),
        "l_quantity",
        "l_extendedprice",
        "l_returnflag",
        policy=LINEITEM_POLICY,
        observe=False,
    ).rows


LINEITEM_QUANTITY_PRICE_CORRELATION_SQL = _corr_sql("l_quantity", "l_extendedprice", "l_returnflag", "lineitem")


def orders_compare_status_within_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order total of status F vs O within each priority."""
    return guard.compare_groups(
        read_table(spark, folder, "orders"),
        "o_totalprice",
        "o_orderstatus",
        "F",
        "O",
        within="o_orderpriority",
        policy=ORDERS_POLICY,
        observe=False,
    ).rows


ORDERS_COMPARE_STATUS_WITHIN_PRIORITY_SQL = _compare_sql("o_totalprice", "o_orderstatus", "F", "O", "o_orderpriority", "orders")


def events_avg_value_by_type_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event value per type, where k counts distinct users rather than rows."""
    return guard.aggregate(
        read_table(spark, folder, "events"),
        "avg",
        "value",
        ["event_type"],
        unit="user_id",
        policy=EVENTS_POLICY,
        observe=False,
    ).rows


EVENTS_AVG_VALUE_BY_TYPE_DISTINCT_USERS_SQL = (
    "SELECT event_type, avg(value) AS value, count(*) AS n, count(DISTINCT user_id) AS users"
    " FROM events GROUP BY 1 HAVING count(DISTINCT user_id) >= 5 AND count(value) >= 5"
)


def guarded_revenue_by_nation_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per nation and market segment of the customers, released with at least 5 customers behind it."""
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    links = [
        Link(read_table(spark, folder, "orders"), "l_orderkey", "o_orderkey", ("o_custkey",)),
        Link(read_table(spark, folder, "customer"), "o_custkey", "c_custkey", ("c_nationkey", "c_mktsegment")),
        Link(read_table(spark, folder, "nation"), "c_nationkey", "n_nationkey", ("n_name",), optional=True),
    ]
    found = aggregate_people(
        read_table(spark, folder, "lineitem"), links, "o_custkey", "sum", revenue, ["n_name", "c_mktsegment"],
        policy=REVENUE_POLICY, measured=("l_extendedprice", "l_discount"), observe=False,
    )
    return found.rows.withColumnsRenamed({"n_name": "nation", "c_mktsegment": "segment", "people": "customers"})


GUARDED_REVENUE_BY_NATION_SEGMENT_SQL = """
SELECT n_name AS nation, c_mktsegment AS segment, sum(l_extendedprice * (1 - l_discount)) AS value,
       count(DISTINCT c_custkey) FILTER (WHERE l_extendedprice * (1 - l_discount) IS NOT NULL) AS customers, count(*) AS n
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
LEFT JOIN (SELECT DISTINCT ON (n_nationkey) * FROM nation) ON c_nationkey = n_nationkey
GROUP BY 1, 2 HAVING customers >= 5
"""


LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def lineitem_measure_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of each line item measure per return flag, over at least 5 values."""
    found = exact_quantiles(read_table(spark, folder, "lineitem"), ["l_returnflag"], LINEITEM_MEASURES, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return found.where(F.col("n") >= guard.K_ANON)


LINEITEM_MEASURE_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT l_returnflag, '{m}' AS measure, count({m}) AS n, quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS p75"
    f" FROM lineitem WHERE NOT isnan({m}) GROUP BY 1 HAVING count({m}) >= 5"
    for m in LINEITEM_MEASURES
)
