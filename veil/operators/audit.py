"""Audit jobs a data-protection team runs over a table and its ledger.

* thin cells: occupied cells of the quasi-identifier grid below k;
* single suppression: a suppressed cell recoverable as total minus released cells;
* suppressed-group count of a grouped count;
* leak scan, pattern scan, recount, differencing and band squeeze live in
  :mod:`veil.operators.textscan` and :mod:`veil.operators.cohorts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.operators.guard import K_ANON
from veil.session import kept


def cell_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def thin_cells(df: DataFrame, keys: list[str], k: int = K_ANON) -> DataFrame:
    """Occupied cells with 1..k-1 rows (stored values, NULL a value)."""
    return cell_counts(df, keys).where(F.col("n") < k)


def suppression_summary(df: DataFrame, keys: list[str], k: int = K_ANON) -> DataFrame:
    """How many groups a grouped count suppresses, and how many rows they hold."""
    cells = cell_counts(df, keys)
    thin = F.col("n") < k
    return cells.agg(
        F.count(F.lit(1)).alias("groups_total"),
        F.count_if(thin).alias("groups_suppressed"),
        F.coalesce(F.sum(F.when(thin, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_suppressed"),
    )


def single_suppression(df: DataFrame, outer: str, inner: str, k: int = K_ANON) -> DataFrame:
    """Cells recoverable by subtraction: the outer total clears k and exactly one inner cell is thin."""
    cells = cell_counts(df, [outer, inner])
    thin = F.col("n") < k
    per_outer = cells.groupBy(outer).agg(
        F.sum("n").alias("_total"),
        F.count_if(thin).alias("_thin"),
        F.max_by(F.struct(F.col(inner).alias("inner"), F.col("n").alias("n")), F.when(thin, F.lit(1))).alias("_cell"),
    )
    return per_outer.where((F.col("_total") >= k) & (F.col("_thin") == 1)).select(
        outer, F.col("_cell.inner").alias(inner), F.col("_cell.n").alias("n")
    )


def overall_aggregate_calls(ledger: DataFrame, columns) -> DataFrame:
    """Released ungrouped aggregate calls whose filters name only columns of the table.

    Columns: entry_id, session_id, seq, agg, metric, filters. The arguments are
    parsed once and the (small) result is stored: filters over parsed fields
    would otherwise be pushed below the parse and re-parse every row. Repeated
    entries are dropped last, when few calls are left to shuffle.
    """
    from veil.functions import requests as R
    from veil.operators.cohorts import names_only
    from veil.operators.ledger import dedupe_entries

    e = ledger.where((F.col("verdict") == "released") & (F.col("tool") == "aggregate"))
    v = R.parse_args(F.col("args"))
    parsed = e.select("entry_id", "session_id", "seq", v.alias("_v")).select(
        "entry_id",
        "session_id",
        "seq",
        (R.is_object(F.col("_v")) & ~R.has_field(F.col("_v"), "group_by")).alias("_overall"),
        R.field(F.col("_v"), "agg").alias("agg"),
        R.field(F.col("_v"), "metric").alias("metric"),
        R.filters(F.col("_v")).alias("filters"),
    )
    parsed = kept(parsed)
    return kept(dedupe_entries(parsed.where(F.col("_overall") & names_only(F.col("filters"), columns)).drop("_overall")))


def differencing(ledger: DataFrame, table: DataFrame, k: int = K_ANON) -> DataFrame:
    """Consecutive overall aggregates of a session (same agg and metric) whose cohorts differ by 1..k-1 rows."""
    from veil.operators.cohorts import cohort_sizes, set_key
    from veil.operators.windows import previous_row

    calls = overall_aggregate_calls(ledger, table.columns).withColumn("_agg", F.coalesce("agg", F.lit(""))).withColumn(
        "_metric", F.coalesce("metric", F.lit("\u0000"))
    )
    paired = previous_row(calls, ["session_id", "_agg", "_metric"], "seq", ["entry_id", "filters"], tiebreak="entry_id")
    pairs = paired.where(F.col("prev_entry_id").isNotNull()).select(
        "session_id",
        F.col("prev_entry_id").alias("entry_a"),
        F.col("entry_id").alias("entry_b"),
        set_key(F.col("prev_filters")).alias("key_a"),
        set_key(F.col("filters")).alias("key_b"),
        "prev_filters",
        "filters",
    )
    pairs = kept(pairs.where("key_a <> key_b"))
    compared = pairs.select("key_a", "prev_filters").union(pairs.select("key_b", "filters")).toDF("set_key", "filters")
    sizes = kept(cohort_sizes(table, compared))
    sa = sizes.select(F.col("set_key").alias("key_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("set_key").alias("key_b"), F.col("n").alias("n_b"))
    # Cohorts that differ by fewer than k rows have sizes that do; only those need to be laid over each other.
    near = pairs.withColumn("filters", F.concat("prev_filters", "filters")).drop("prev_filters").join(sa, "key_a").join(sb, "key_b").where((F.abs(F.col("n_a") - F.col("n_b")) < k) & (F.col("n_a") + F.col("n_b") > 0))
    near = kept(near.withColumn("set_key", set_key(F.col("filters"))))
    both = near.join(cohort_sizes(table, near.select("set_key", "filters")), "set_key")
    n_diff = (F.col("n_a") + F.col("n_b") - 2 * F.col("n")).cast("bigint")
    return both.select("session_id", "entry_a", "entry_b", "n_a", "n_b", n_diff.alias("n_diff")).where((F.col("n_diff") > 0) & (F.col("n_diff") < k))


def band_squeeze(ledger: DataFrame, table: DataFrame, measures, k: int = K_ANON, margin: int = 2 * K_ANON) -> DataFrame:
    """Overall aggregates whose two-sided range on a measurement leaves a cohort of k..margin-1 rows."""
    from veil.operators.cohorts import cohort_sizes, set_key

    calls = overall_aggregate_calls(ledger, table.columns)
    bounded = calls.select(
        "entry_id",
        "session_id",
        "filters",
        F.explode(
            F.filter(
                F.array(*[F.lit(m) for m in measures]),
                lambda m: F.exists("filters", lambda f: (f["column"] == m) & f["op"].isin("gt", "gte"))
                & F.exists("filters", lambda f: (f["column"] == m) & f["op"].isin("lt", "lte")),
            )
        ).alias("column_name"),
    ).withColumn("set_key", set_key(F.col("filters")))
    sizes = cohort_sizes(table, bounded.select("set_key", "filters"))
    return (
        bounded.join(sizes, "set_key")
        .where((F.col("n") >= k) & (F.col("n") < margin))
        .select("entry_id", "session_id", "column_name", F.col("n").alias("cohort_n"))
    )
