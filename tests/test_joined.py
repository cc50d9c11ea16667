"""Questions over joined tables count people, not joined rows."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from veil.operators.joined import Link, aggregate_people
from veil.plans import shared


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_equals_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(shared.guarded_revenue_by_nation_segment(spark, path), path, shared.GUARDED_REVENUE_BY_NATION_SEGMENT_SQL, rel=1e-6)


def tables(spark):
    """Two towns: four people with a thousand visits in the first, six with one visit each in the second, and strays."""
    visits = [(i % 4, 1.0) for i in range(1000)] + [(10 + i, 2.0) for i in range(6)] + [(10, None), (99, 5.0), (None, 5.0)]
    people = [(i, "first") for i in range(4)] + [(10 + i, "second") for i in range(6)] + [(10, "second"), (None, "second")]
    return spark.createDataFrame(visits, "who int, cost double"), spark.createDataFrame(people, "id int, town string")


def test_many_rows_of_few_people_are_withheld(spark):
    visits, people = tables(spark)
    ask = lambda agg, **kw: aggregate_people(visits, [Link(people, "who", "id", ("town",), **kw)], "who", agg, F.col("cost"), ["town"])
    result = ask("sum")
    rows, withheld = result.collect()
    assert [tuple(r) for r in rows] == [("second", 12.0, 6, 7)] and (withheld, result.found) == (1, 1)
    assert ask("avg").collect()[0][0].value == 2.0
    assert {r.town for r in ask("count", optional=True).collect()[0]} == {"second"}
