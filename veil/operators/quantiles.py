"""Exact quantiles of groups of any size.

Distinct values are counted and dealt over tasks in ascending order. How many values each task
holds of a group tells which task holds a wanted rank, and only there values are counted one
by one. So no task sees all values of a group, whatever their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.session import kept


def same(left: str, right: str, keys: Sequence[str]) -> Column:
    """Equality of ``keys`` between two aliased tables, null equal to null."""
    found = F.lit(True)
    for key in keys:
        found = found & F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return found


def exact_quantiles(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], probabilities: Mapping[str, float]) -> DataFrame:
    """Quantiles of each of ``measures`` per group: ``keys``, ``measure``, ``n`` values, and one column per name in ``probabilities``.

    The quantile q is the value at place q * (n - 1) in ascending order from 0, or the point between
    its neighbours. Nulls and NaN are no values; a group without values gives no row.
    """
    listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    values = rows.select(*keys, F.inline(listed)).where("v is not null and not isnan(v)")
    group = [*keys, "measure"]
    order = [F.col(c).asc_nulls_first() for c in (*group, "v")]
    counts = values.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("times"))
    dealt = kept(counts.repartitionByRange(*order).withColumn("task", F.spark_partition_id()))

    by_task = dealt.groupBy(*group, "task").agg(F.sum("times").alias("held"))
    earlier = Window.partitionBy(*group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).withColumn("n", F.sum("held").over(Window.partitionBy(*group)))
    place = {name: F.lit(q) * (F.col("n") - 1) for name, q in probabilities.items()}
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(p), F.ceil(p)) for p in place.values()])))
    here = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))
    wanted = by_task.withColumn("ranks", here).where("size(ranks) > 0").drop("held")

    near = dealt.alias("d").join(wanted.alias("w"), same("d", "w", [*group, "task"])).select("d.*", "before", "n", "ranks")
    upto = F.col("before") + F.sum("times").over(Window.partitionBy(*group, "task").orderBy("v"))
    held = near.withColumn("upto", upto).withColumn("ranks", F.filter("ranks", lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("times"))))
    found = held.select(*group, "n", "v", F.explode("ranks").alias("rank")).groupBy(*group, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def value(at_place: Column) -> Column:
        low, high = F.element_at("at", F.floor(at_place)), F.element_at("at", F.ceil(at_place))
        return low + (high - low) * (at_place - F.floor(at_place))

    return found.select(*group, "n", *[value(p).alias(name) for name, p in place.items()])
