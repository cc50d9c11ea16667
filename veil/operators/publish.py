"""Tables of counts and pay that may be published as they are, and how risky groupings would be."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.operators.guard import K_ANON


def headcount_table(df: DataFrame, outer: str, inner: str, k: int = K_ANON) -> DataFrame:
    """Rows per ``inner`` value within each ``outer`` one, with totals, hiding (null ``n``) what could be worked out from a total.

    Thin counts are hidden, then the smallest others, until at least two are hidden that hold ``k`` rows
    together and are not all single rows. Totals under ``k`` and those of single rows only are left out.
    A window holds the counts of one ``outer`` value, never its rows.
    """
    cells = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(outer)
    smallest_first = whole.orderBy("rows", F.col(inner).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = cells.withColumns(
        {"total": F.sum("rows").over(whole), "largest": F.max("rows").over(whole), "thin": F.count_if(F.col("rows") < k).over(whole), "place": F.count(F.lit(1)).over(smallest_first), "upto": F.sum("rows").over(smallest_first)}
    )
    enough = (F.col("place") >= F.greatest(F.col("thin"), F.lit(2))) & (F.col("upto") >= k) & (F.col("rows") > 1)
    hidden = (F.col("thin") > 0) & (F.col("place") <= F.coalesce(F.min(F.when(enough, F.col("place"))).over(whole), F.col("place")))
    shown = ranked.where((F.col("total") >= k) & (F.col("largest") > 1)).withColumn("n", F.when(~hidden, F.col("rows")))
    return shown.select(outer, inner, F.col("total").alias(f"{outer}_total"), "n")


def grouping_risks(df: DataFrame, columns: Sequence[str], k: int = K_ANON) -> DataFrame:
    """For every combination of ``columns``: its groups, those under ``k`` rows and the rows in them, and groups of one row."""
    counted = df.cube(*columns).agg(F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("rows"))
    thin = F.col("rows") < k
    found = counted.groupBy("left_out").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(thin).alias("thin_groups"), F.sum(F.when(thin, F.col("rows")).otherwise(0)).alias("thin_rows"), F.count_if(F.col("rows") == 1).alias("single_rows")
    )
    every = [(",".join(c), sum(1 << (len(columns) - 1 - i) for i, name in enumerate(columns) if name not in c)) for n in range(1, len(columns) + 1) for c in combinations(columns, n)]
    names = df.sparkSession.createDataFrame(every, "grouping string, left_out long")
    return names.join(found, "left_out", "left").drop("left_out").fillna(0)


def pay_bands(df: DataFrame, keys: Sequence[str], pay: str, step: int, k: int = K_ANON) -> DataFrame:
    """Bands of ``pay`` per group with at least ``k`` rows each, on edges that are multiples of ``step``.

    The lowest band has no lower edge and the highest no upper one, so nobody's pay bounds the table.
    Groups with fewer than ``k`` values are left out. What is put together per group are the counts of
    steps, as many as pay differs, not its rows.
    """
    steps = df.where(F.col(pay).isNotNull()).groupBy(*keys, F.floor(F.col(pay) / step).cast("long").alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    groups = steps.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("slot", "rows"))).alias("slots"), F.sum("rows").alias("all")).where(F.col("all") >= k)
    start = F.struct(F.lit(0).cast("long").alias("open"), F.array().cast("array<struct<edge: bigint, n: bigint>>").alias("bands"))

    def add(state: Column, slot: Column) -> Column:
        held = state["open"] + slot["rows"]
        closed = F.array_append(state["bands"], F.struct(((slot["slot"] + 1) * step).alias("edge"), held.alias("n")))
        return F.struct(F.when(held >= k, 0).otherwise(held).cast("long").alias("open"), F.when(held >= k, closed).otherwise(state["bands"]).alias("bands"))

    cut = groups.withColumn("cut", F.aggregate("slots", start, add)).withColumn("last", F.size("cut.bands") - 1)
    bands = cut.select(*keys, "cut", "last", F.posexplode("cut.bands").alias("at", "band"))
    top = F.col("at") == F.col("last")
    return bands.select(
        *keys, (F.col("at") + 1).cast("int").alias("band"), F.get("cut.bands", F.col("at") - 1)["edge"].alias("pay_from"), F.when(~top, F.col("band.edge")).alias("pay_to"),
        (F.col("band.n") + F.when(top, F.col("cut.open")).otherwise(0)).alias("n"),
    )
