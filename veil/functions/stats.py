"""Aggregate functions the guard can release, as JVM-side Column expressions.

Every function here runs inside Spark's partial/final aggregation, so grouped
queries combine map-side before the shuffle. Quantiles are exact
(``percentile`` keeps a value -> count map per group and interpolates
linearly); ``approx=True`` swaps in ``percentile_approx`` for groups too large
for an exact map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AGGREGATES = ("count", "avg", "sum", "median", "p25", "p75", "stddev", "min", "max")
QUANTILES = {"median": 0.5, "p25": 0.25, "p75": 0.75}
# Relative accuracy of the approximate quantile: 1 / accuracy of the count.
APPROX_ACCURACY = 10_000


def metric_value(agg: str, metric: Column | None, approx: bool = False) -> Column:
    """The released value of one aggregate, always a double."""
    if agg == "count":
        return F.count(F.lit(1)).cast("double")
    if metric is None:
        raise ValueError(f"agg {agg!r} needs a metric")
    m = metric.cast("double")
    if agg == "avg":
        return F.avg(m)
    if agg == "sum":
        return F.sum(m)
    if agg in QUANTILES:
        if approx:
            return F.percentile_approx(m, QUANTILES[agg], APPROX_ACCURACY).cast("double")
        return F.percentile(m, F.lit(QUANTILES[agg]))
    if agg == "stddev":
        return F.stddev_samp(m)
    if agg == "min":
        return F.min(m)
    if agg == "max":
        return F.max(m)
    raise ValueError(f"unknown aggregate {agg!r}")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL (not an error) when a side is constant.

    Spark's ``corr`` raises a division-by-zero under ANSI mode on a constant
    side, so r is assembled from population co-moments with ``try_divide``.
    """
    both = x.isNotNull() & y.isNotNull()
    xp = F.when(both, x.cast("double"))
    yp = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_pop(xp, yp), F.sqrt(F.var_pop(xp) * F.var_pop(yp)))


def pair_count(x: Column, y: Column) -> Column:
    return F.count_if(x.isNotNull() & y.isNotNull())


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles)."""
    return F.round(value, digits)
