"""Filter specs -> Column predicates.

A filter is ``{column, op, value}`` with ``op`` one of eq, neq, gt, gte, lt,
lte; all filters of a request are ANDed. Comparisons use SQL semantics, so a
NULL operand fails every filter, ``neq`` included.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FILTER_OPS = ("eq", "neq", "gt", "gte", "lt", "lte")
RANGE_OPS = ("gt", "gte", "lt", "lte")

COMPARE = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


@dataclass(frozen=True)
class Filter:
    column: str
    op: str
    value: object


def as_filter(f) -> Filter:
    if isinstance(f, Filter):
        return f
    if isinstance(f, dict):
        return Filter(f.get("column"), f.get("op"), f.get("value"))
    column, op, value = f
    return Filter(column, op, value)


def predicate(f: Filter) -> Column:
    """One filter as a Column; the literal keeps its own type (text or number)."""
    return COMPARE[f.op](F.col(f.column), F.lit(f.value))


def conjunction(filters) -> Column | None:
    preds = [predicate(as_filter(f)) for f in filters or ()]
    if not preds:
        return None
    return functools.reduce(operator.and_, preds)


def apply_filters(df, filters):
    cond = conjunction(filters)
    return df if cond is None else df.where(cond)
