"""Chart-ready frames built from released rows (the drawing itself is the caller's).

Released results are at most ``MAX_ROWS`` rows, so these frames are small;
they still run as Spark plans on top of the guarded result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

CHART_KINDS = ("bar", "line", "area", "dot", "histogram")


def chart_frame(rows: DataFrame, x: str, y: str, series: str | None = None, kind: str = "bar") -> DataFrame:
    """x, y, series, kind; rows whose y is not a finite number are dropped.

    For bars x is text; for other kinds a column of numbers stays one.
    """
    if kind not in CHART_KINDS:
        raise ValueError(f"kind must be one of {CHART_KINDS}")
    yv = F.col(y).try_cast("double")
    finite = yv.isNotNull() & ~F.isnan(yv) & (F.abs(yv) != F.lit(float("inf")))
    numbers = kind != "bar" and isinstance(rows.select(x).schema[0].dataType, NumericType)
    xv = F.col(x).cast("double" if numbers else "string")
    s = F.col(series).cast("string") if series else F.lit(None).cast("string")
    return rows.where(finite).select(xv.alias("x"), yv.alias("y"), s.alias("series"), F.lit(kind).alias("kind"))


def bar_width(hist: DataFrame, start: str = "bin_start") -> DataFrame:
    """Distance between the two smallest distinct bin starts, or 1 with fewer than two."""
    starts = F.array_sort(F.collect_set(F.col(start).cast("double")))
    return hist.agg(starts.alias("_s")).select(
        F.when(F.size("_s") >= 2, F.get("_s", 1) - F.get("_s", 0)).otherwise(F.lit(1.0)).alias("width")
    )


def category_domain(rows: DataFrame, x: str, order: list) -> DataFrame:
    """Distinct x in order of first appearance, with its 1-based position on the axis."""
    numbered = rows.withColumn("_row", F.row_number().over(Window.orderBy(*order)))
    first = numbered.groupBy(x).agg(F.min("_row").alias("_first"))
    return first.select(x, F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"))
