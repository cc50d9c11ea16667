"""Arguments of the guarded tools: which ones each tool needs, and what they may be."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from veil.functions import requests as R
from veil.functions.filters import FILTER_OPS
from veil.functions.stats import AGGREGATES

#: Arguments without which a tool cannot answer. An aggregate other than count also needs ``metric``.
REQUIRED = {
    "aggregate": ("agg",),
    "list_group_values": ("column",),
    "distribution": ("column",),
    "correlate": ("x", "y"),
    "compare_groups": ("metric", "split_by", "group_a", "group_b"),
    "describe_dataset": (),
    "policy_report": (),
    "render_chart": ("kind", "x", "y"),
}


def missing_arguments(tool: str, arguments: Mapping[str, object]) -> list[str]:
    """Required arguments of a call that are absent, null or empty text."""
    needed = [*REQUIRED[tool]]
    if tool == "aggregate" and arguments.get("agg") not in (None, "", "count"):
        needed.append("metric")
    return [name for name in needed if arguments.get(name) in (None, "")]


#: Values that an argument may have, by tool; a pair of numbers is a range of whole ones.
ALLOWED = {
    ("aggregate", "agg"): AGGREGATES,
    ("aggregate", "sort"): ("value_desc", "value_asc", "group_asc"),
    ("aggregate", "limit"): range(1, 201),
    ("distribution", "bins"): range(2, 51),
    ("render_chart", "kind"): ("bar", "line", "area", "dot", "histogram"),
}
FILTERED_TOOLS = ("aggregate", "distribution", "correlate", "compare_groups")
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _given(v: Column, name: str) -> Column:
    """Whether an argument is there: not absent, null or empty text."""
    return R.has_field(v, name) & (F.coalesce(R.field(v, name), F.lit("?")) != "")


def _kind(v: Column, path: str) -> Column:
    return F.coalesce(R.value_kind(F.schema_of_variant(F.try_variant_get(v, path, "variant"))), F.lit("null"))


def _is_allowed(v: Column, name: str, allowed: tuple[str, ...] | range) -> Column:
    if isinstance(allowed, range):
        value = R.field(v, name, "double")
        return (_kind(v, f"$.{name}") == "number") & (value == F.floor(value)) & value.between(allowed[0], allowed[-1])
    return (_kind(v, f"$.{name}") == "string") & R.field(v, name).isin(*allowed)


def _filters_fit(v: Column, numeric: tuple[str, ...]) -> Column:
    """Whether filters are a list of comparisons, each with a number where the column holds numbers."""

    def fits(f: Column) -> Column:
        value, column = _kind(f, "$.value"), F.try_variant_get(f, "$.column", "string")
        reads = (value == "number") | ((value == "string") & F.try_variant_get(f, "$.value", "string").rlike(NUMBER))
        whole = R.is_object(f) & (_kind(f, "$.column") == "string") & F.try_variant_get(f, "$.op", "string").isin(*FILTER_OPS) & (value != "null")
        return F.coalesce(whole & (~column.isin(*numeric) | reads), F.lit(False))

    items = F.try_variant_get(v, "$.filters", "array<variant>")
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.filters", "variant")).startswith("ARRAY") & F.forall(items, fits), F.lit(False))


def argument_faults(tool: Column, v: Column, numeric: tuple[str, ...]) -> Column:
    """Missing and invalid arguments of a call as array<struct<argument, fault>>; ``numeric`` names the columns of numbers."""
    faults = []

    def note(when: Column, argument: str, fault: str) -> None:
        faults.append(F.when(F.coalesce(when, F.lit(False)), F.struct(F.lit(argument).alias("argument"), F.lit(fault).alias("fault"))))

    for name, needed in REQUIRED.items():
        for argument in needed:
            note((tool == name) & ~_given(v, argument), argument, "missing")
    note((tool == "aggregate") & R.field(v, "agg").isin(*AGGREGATES) & (R.field(v, "agg") != "count") & ~_given(v, "metric"), "metric", "missing")
    for (name, argument), allowed in ALLOWED.items():
        note((tool == name) & _given(v, argument) & ~F.coalesce(_is_allowed(v, argument, allowed), F.lit(False)), argument, "invalid")
    note(tool.isin(*FILTERED_TOOLS) & _given(v, "filters") & ~_filters_fit(v, numeric), "filters", "invalid")
    return F.array_compact(F.array(*faults))
