"""Hash trees against a plain tree built in Python, on small rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from veil.llm.manifest import BLOCK, append_nodes, build_manifest, check_copies, folded, height, prove, row_digest, siblings

FIELDS = ["id", "source", "text"]


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 100, BLOCK])
def test_siblings_are_found_by_position(leaves):
    names = [h(str(i)) for i in range(leaves)]
    levels = levels_of(names)
    log = append_nodes(names, height(leaves))
    assert sorted(log) == sorted(n for level in levels for n in level) and log[-1] == levels[-1][0]
    for i in range(leaves):
        node = names[i]
        for left, right in zip(*siblings(log, i, leaves, height(leaves))):
            node = h(left, node, right)
        assert node == log[-1]


def rows_of(spark):
    rows = [(i, "big", f"text {i}\n") for i in range(BLOCK * 3 + 7)] + [(i, f"s{i % 5}", "é\n" * i) for i in range(40)]
    rows += [(1, None, "without source"), (None, "s1", None), (7, "big", "text 7\n"), (7, "big", "another text"), (2**60 + 1, "s1", "")]
    return spark.createDataFrame(rows, "id long, source string, text string").repartition(7)


@pytest.fixture
def small_tasks(spark):
    """Small tasks are not joined into larger ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_every_row_leads_to_the_root_of_a_plain_tree(spark, small_tasks):
    rows = rows_of(spark)
    found = check_copies(rows.withColumn("copy", F.when(F.col("id") == 9, "changed").otherwise(F.col("text"))), FIELDS, {"text": "copy"}, "source", ["id"]).collect()
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.source, []).append((r.id is not None, r.id or 0, h(*map(text, r))))
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    ends = {n: levels_of([leaf for *_, leaf in sorted(groups[n])])[-1][0] for n in names}
    root = levels_of([ends[n] for n in names])[-1][0]
    assert sorted(r.leaf for r in found) == sorted(leaf for g in groups.values() for *_, leaf in g)
    assert {r.root for r in found} == {root} and {r.subroot for r in found} == set(ends.values())
    assert all(r.verified == (r.id != 9) == (r.folded_root == root) for r in found)
    assert 2**60 + 1 in {r.id for r in found}


def test_a_swapped_or_missing_row_changes_the_root(spark):
    rows = rows_of(spark).select("source", "id", row_digest([F.col(f) for f in FIELDS]).alias("leaf"))
    root = build_manifest(rows, "source", ["id"]).root
    assert build_manifest(rows.repartition(3), "source", ["id"]).root == root
    assert build_manifest(rows.where("id is null or id <> 20"), "source", ["id"]).root != root
    assert build_manifest(rows.withColumn("id", F.when(F.col("id") == 20, 1000).otherwise(F.col("id"))), "source", ["id"]).root != root


def test_many_groups_and_tiers(spark):
    rows = spark.range(BLOCK + 60).select(F.col("id"), F.concat(F.lit("g"), F.col("id")).alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    built = build_manifest(rows, "source", ["id"])
    assert len(built.top_logs) == 2
    ends = prove(built).select(folded(F.col("leaf"), F.col("left"), F.col("right")).alias("end")).distinct().collect()
    assert [r.end for r in ends] == [built.root]


def test_empty_table_and_other_columns(spark):
    rows = rows_of(spark).withColumn("leaf", F.lit("x")).withColumn("task", F.lit(1)).withColumn("copy", F.col("text"))
    assert check_copies(rows.limit(0), FIELDS, {"text": "copy"}, "source", ["id"]).collect() == []
    assert all(r.verified for r in check_copies(rows.limit(5), FIELDS, {"text": "copy"}, "source", ["id"]).collect())
