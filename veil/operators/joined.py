"""Guarded questions over joined tables, where k counts people instead of joined rows.

A customer with a thousand line items is still one person. Rows are summed up per person
before they are grouped, so the people behind a group are counted by plain addition, and the
large table is reduced to one row per key before it moves for a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.operators.guard import K_ANON, GuardedResult, Policy, PolicyError, release

#: Aggregates that can be put together from sums and counts per person.
PEOPLE_AGGREGATES = ("count", "sum", "avg")


@dataclass(frozen=True)
class Link:
    """How rows find their row in a further table: its ``key`` equals their ``column``.

    Rows without one are left out, or keep nulls if the link is ``optional``. Only ``adds``
    is taken from the table; of rows with the same key one counts.
    """

    table: DataFrame
    column: str
    key: str
    adds: tuple[str, ...]
    optional: bool = False


def aggregate_people(
    rows: DataFrame,
    links: Sequence[Link],
    person: str,
    agg: str,
    measure: Column | None,
    group_by: Sequence[str],
    *,
    policy: Policy | None = None,
    measured: Sequence[str] = (),
    k: int = K_ANON,
    observe: bool = True,
) -> GuardedResult:
    """``agg`` of ``measure`` per group, released only with at least ``k`` people who have a value in it.

    ``person`` identifies people and may come from a link; rows without one are nobody's and
    count in ``n`` and the value, not in ``people``. ``measured`` names the columns behind
    ``measure``, for the policy. Returns the groups with ``value``, ``people`` and ``n`` rows.
    """
    if agg not in PEOPLE_AGGREGATES:
        raise PolicyError(f'"{agg}" cannot be taken over joined tables.', f"Aggregates here: {', '.join(PEOPLE_AGGREGATES)}.")
    if agg != "count" and measure is None:
        raise PolicyError(f'The argument "measure" is missing: {agg} is taken of a column.', "Name a column of numbers, or count rows.")
    if policy is not None:
        for name in measured:
            policy.assert_measurable(name, agg)
        for name in group_by:
            policy.assert_groupable(name)

    used = {person, *group_by, *(link.column for link in links)}
    value = F.lit(1.0) if measure is None else measure.cast("double")
    own = [c for c in rows.columns if c in used]
    sums = rows.select(*own, value.alias("_value")).groupBy(*own).agg(F.sum("_value").alias("_sum"), F.count("_value").alias("_values"), F.count(F.lit(1)).alias("_rows"))
    for link in links:
        known = link.table.select(F.col(link.key).alias("_key"), *link.adds).where("_key is not null").dropDuplicates(["_key"])
        sums = sums.join(known, F.col(link.column) == F.col("_key"), "left" if link.optional else "inner").drop("_key")
    totals = [F.sum(c).alias(c) for c in ("_sum", "_values", "_rows")]
    people = sums.groupBy(person, *group_by).agg(*totals)
    somebody = (F.col("_values") > 0) & F.col(person).isNotNull()
    grouped = people.groupBy(*group_by).agg(F.count_if(somebody).alias("people"), *totals)
    kept, observation = release(grouped, F.col("people") >= k, observe)
    result = F.col("_rows").cast("double") if agg == "count" else F.col("_sum") if agg == "sum" else F.col("_sum") / F.col("_values")
    return GuardedResult(kept.select(*group_by, result.alias("value"), "people", F.col("_rows").alias("n")), observation)
