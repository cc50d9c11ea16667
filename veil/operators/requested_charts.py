"""Charts that callers ask for, drawn from rows they were already given.

A request names two fields, and the latest released answer of its session that has both is
plotted. Answers are looked up by the names of their fields, of which a session has few,
so a session with very many calls and charts does not pair each with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions import requests as R
from veil.functions.jsontext import field_text, rows_after_summary, rows_of_list
from veil.operators.chart import CHART_KINDS
from veil.operators.ledger import dedupe_entries
from veil.session import kept

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(text: Column) -> Column:
    """The finite number that a text reads as, or null."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def chart_requests(requests: DataFrame) -> DataFrame:
    """Each request for a chart once: its ``kind``, ``x``, ``y`` and ``series``, own ``rows`` if it has any, and ``fault``."""
    asked = requests.where("tool = 'render_chart'").dropDuplicates(["request_id"]).withColumn("v", R.parse_args(F.col("args")))
    v = F.col("v")
    kind_of = lambda name: F.coalesce(R.value_kind(F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))), F.lit("null"))
    fault = F.when(~R.is_object(v), "arguments are no JSON object").when(~F.coalesce(R.field(v, "kind").isin(*CHART_KINDS), F.lit(False)), "kind of chart is missing or unknown")
    for name in ("x", "y"):
        fault = fault.when(kind_of(name) != "string", f"{name} names no field")
    fault = fault.when(~kind_of("series").isin("null", "string"), "series names no field")
    own = F.schema_of_variant(F.try_variant_get(v, "$.rows", "variant")).startswith("ARRAY")
    read = asked.select("request_id", "session_id", *[R.field(v, n).alias(n) for n in ("kind", "x", "y", "series")], fault.alias("fault"), F.coalesce(own, F.lit(False)).alias("own"), "args")
    rows = rows_of_list(F.when(F.col("own"), field_text(F.when(F.col("own"), F.col("args")).otherwise("{}"), F.lit("rows"))))
    return read.withColumn("rows", rows).drop("args")


def answers_for(wanted: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each ``session_id``, ``x`` and ``y``: the rows of the latest released answer with an object that has both fields."""
    pairs = wanted.select("session_id", "x", "y").distinct()
    entries = dedupe_entries(ledger.where("verdict = 'released'")).join(pairs.select("session_id").distinct(), "session_id", "left_semi")
    given = kept(entries.select("entry_id", "session_id", "seq", rows_after_summary("returned").alias("rows")).where("size(rows) > 0"))
    shapes = given.select("entry_id", "session_id", "seq", F.explode(F.array_distinct(F.transform("rows", lambda r: F.array_sort(F.map_keys(r["fields"]))))).alias("fields"))
    latest = shapes.groupBy("session_id", "fields").agg(F.max(F.struct("seq", "entry_id")).alias("last"))
    both = latest.join(pairs, "session_id").where(F.array_contains("fields", F.col("x")) & F.array_contains("fields", F.col("y")))
    chosen = both.groupBy("session_id", "x", "y").agg(F.max("last")["entry_id"].alias("entry_id"))
    return chosen.join(given.select("entry_id", "rows"), "entry_id").drop("entry_id")


def chart_points(requests: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points to draw for each chart request, and the requests without any, with the reason.

    A row whose y is no finite number is dropped. x stays a number where it reads as one,
    except in bar charts, whose axis is one of names.
    """
    asked = kept(chart_requests(requests))
    valid = asked.where("fault is null")
    found = answers_for(valid.where("not own"), ledger).withColumnRenamed("rows", "given")
    rows = valid.join(found, ["session_id", "x", "y"], "left").withColumn("rows", F.when(F.col("own"), F.col("rows")).otherwise(F.col("given")))
    points = rows.select("request_id", "kind", "x", "y", "series", F.explode("rows").alias("row"))
    text = lambda name: F.coalesce(F.try_element_at("row.fields", F.col(name)), F.lit(""))
    x_number = F.when(F.col("kind") != "bar", number(text("x")))
    drawn = kept(
        points.select(
            "request_id", F.col("row.place").alias("position"), "kind", F.when(x_number.isNull(), text("x")).alias("x_text"), x_number.alias("x_number"),
            number(text("y")).alias("y"), F.when(F.col("series").isNotNull(), text("series")).alias("series"),
        ).where("y is not null")
    )
    reason = F.coalesce("fault", F.when(F.size("rows") > 0, "no row has a number to plot").otherwise("no released rows have these fields"))
    tried = rows.select("request_id", "fault", "rows").unionByName(asked.where("fault is not null").select("request_id", "fault", "rows"))
    return drawn, tried.join(drawn, "request_id", "left_anti").select("request_id", reason.alias("reason"))
