"""Manifest of a dataset as hash trees that prove single rows without the other rows.

Every row is a leaf. The leaves of a group (for instance a source) stand in a fixed order;
each three nodes in a row have one parent until one node is left, and the groups' nodes
form one more tree in the same way. Its single node stands for the whole dataset.

Trees of any size are built in tasks of bounded size: a builder takes an aligned block of
``BLOCK`` leaves and appends each node to its log when the node is complete, so the log is
in postorder. The last nodes of the blocks are the leaves of the next tier. Where a node
stands in such a log follows from the sizes of the subtrees before it, so the siblings that
prove a row are looked up by position; no links between nodes are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veil.session import kept, work_path

#: Children of a node, levels of nodes above the leaves of a block, and its leaves.
CHILDREN = 3
LEVELS = 5
BLOCK = CHILDREN**LEVELS
#: Where each leaf of a block stands in its log: after the leaves before it and the subtrees that they complete.
LEAF_PLACES = [leaf + sum(leaf // CHILDREN**level for level in range(1, LEVELS + 1)) for leaf in range(BLOCK)]


class Manifest(NamedTuple):
    """Name of the grouping column, numbered leaves, logs of the groups' trees by tier, their last nodes, logs of the tree above them, and its last node."""

    group: str
    leaves: DataFrame
    logs: list[DataFrame]
    groups: DataFrame
    top_logs: list[DataFrame]
    root: str | None


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it so that no two rows read alike; null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree that ends in one node."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // CHILDREN), levels + 1
    return levels


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of a block: its leaves and the nodes of ``levels`` levels above them, each appended once it is complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == CHILDREN:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(digest(*children), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a leaf and of each node above it within their parents, from the leaf upwards."""
    left, right = [], []
    for level in range(levels):
        span = CHILDREN**level
        own = leaf // span
        first = own - own % CHILDREN
        ends = [min((node + 1) * span, leaves) - 1 for node in range(first, min(first + CHILDREN, -(-leaves // span)))]
        run = [log[LEAF_PLACES[end] + level] for end in ends]
        left.append("".join(run[: own - first]))
        right.append("".join(run[own - first + 1 :]))
    return left, right


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``leaf_index``: the place of each within its group, from 0, in ``order`` (nulls first).

    Rows are dealt over tasks by ranges of group and order, so a large group spreads over
    many. A task counts on from the rows that its first group has in earlier tasks; that is
    one number a task.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = kept(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("task", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(group, "task").count().select("task", F.sum("count").over(earlier).alias("carried")).dropna()
    counted = dealt.join(F.broadcast(carried), "task", "left").drop("task")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, following = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(batch.schema.get_field_index(group))
            codes = names.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            index = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
            at = batch.schema.get_field_index("carried")
            if following is None or names[0].as_py() == last:
                head = starts[1] if len(starts) > 1 else len(codes)
                index[:head] += batch.column(at)[0].as_py() or 0 if following is None else following
            last, following = names[-1].as_py(), int(index[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(index, pa.int64())], [*batch.schema.names[:at], "leaf_index"])

    return kept(counted.mapInArrow(number, counted.withColumnRenamed("carried", "leaf_index").schema))


def _build_logs(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees by tier, from ``tree``, ``leaf_index`` and ``leaf``; a row is one block with its ``nodes`` and number of ``leaves``."""

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        nodes = append_nodes(list(frame.sort_values("leaf_index")["leaf"]), _levels(key[1], len(frame)))
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "leaves": [len(frame)], "nodes": [nodes]})

    kind, tiers = leaves.schema["tree"].dataType.simpleString(), []
    while not tiers or not tiers[-1].where("block > 0").isEmpty():
        blocks = leaves.select("tree", _block(), "leaf_index", "leaf").groupBy("tree", "block")
        path = work_path(leaves.sparkSession, "manifest-log")
        blocks.applyInPandas(build, f"tree {kind}, block long, leaves int, nodes array<string>").write.parquet(path)
        tiers.append(leaves.sparkSession.read.parquet(path))
        leaves = tiers[-1].select("tree", F.col("block").alias("leaf_index"), F.element_at("nodes", -1).alias("leaf"))
    return tiers


def _block() -> Column:
    return F.floor(F.col("leaf_index") / BLOCK).cast("long").alias("block")


def _levels(block: int, leaves: int) -> int:
    """Levels that a block's log has: only the first block can be a whole tree, which ends as soon as one node is left."""
    return LEVELS if block else height(leaves)


def build_manifest(rows: DataFrame, group: str, order: list[str]) -> Manifest:
    """Hash trees over ``rows``, whose column ``leaf`` holds their digests.

    Rows that are equal in ``order`` stand in the order of their digests; rows without a group
    form a group of their own, the first one. An empty table has no root.
    """
    leaves = numbered(rows, group, [*order, "leaf"])
    logs = _build_logs(leaves.select(F.col(group).alias("tree"), "leaf_index", "leaf"))
    ends = logs[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.element_at("nodes", -1).alias("leaf"))
    groups = numbered(ends, "tree", ["name"])
    top_logs = _build_logs(groups)
    root = top_logs[-1].select(F.element_at("nodes", -1)).first()
    return Manifest(group, leaves, logs, groups, top_logs, root and root[0])


def _with_above(log: DataFrame, above: DataFrame) -> DataFrame:
    """Each block of a log with the siblings of its last node and of the nodes above that."""
    upper = above.withColumnsRenamed({"tree": "upper_tree", "leaf_index": "upper_index"})
    return log.join(upper, F.col("tree").eqNullSafe(F.col("upper_tree")) & (F.col("block") == F.col("upper_index"))).drop("upper_tree", "upper_index")


def _paths(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings up to the last node of all for each leaf of the lowest of ``logs``, given those of the trees' last nodes."""

    def descend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                found = [siblings(r.nodes, leaf, r.leaves, _levels(r.block, r.leaves)) for leaf in range(r.leaves)]
                sides = {"left": [[*own, *r.left] for own, _ in found], "right": [[*own, *r.right] for _, own in found]}
                yield pd.DataFrame({"tree": [r.tree] * r.leaves, "leaf_index": r.block * BLOCK + np.arange(r.leaves), **sides})

    for log in reversed(logs):
        above = _with_above(log, above).mapInPandas(descend, above.schema)
    return above


def prove(manifest: Manifest) -> DataFrame:
    """The leaves with what proves them: ``left`` and ``right`` hold the siblings on either side, from the leaf to the root.

    ``subroot`` is the last node of the row's group. Blocks meet their leaves in tasks of at
    most ``BLOCK`` rows, whatever the size of a group.
    """
    none = F.array().cast("array<string>")
    start = manifest.top_logs[-1].select("tree", F.col("block").alias("leaf_index"), none.alias("left"), none.alias("right"))
    tops = _paths(manifest.top_logs, start).drop("tree")
    above = manifest.groups.join(tops, "leaf_index").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("leaf_index"), "left", "right")
    above = _paths(manifest.logs[1:], above)
    blocks = _with_above(manifest.logs[0], above)
    ends = manifest.groups.select(F.col("name").alias("end_of"), F.col("leaf").alias("subroot"))
    blocks = blocks.join(ends, F.col("tree").eqNullSafe(F.col("end_of"))).drop("end_of")
    leaves = manifest.leaves.withColumn("block", _block())
    sides = [pa.field(side, pa.list_(pa.string())) for side in ("left", "right")]

    def look_up(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows
        b = block.to_pylist()[0]
        levels = _levels(b["block"], b["leaves"])
        found = [siblings(b["nodes"], i % BLOCK, b["leaves"], levels) for i in rows["leaf_index"].to_pylist()]
        rows = rows.drop_columns(["block"]).append_column("subroot", pa.array([b["subroot"]] * rows.num_rows, pa.string()))
        for side, field in enumerate(sides):
            rows = rows.append_column(field, pa.array([own[side] + b[field.name] for own in found], field.type))
        return rows

    schema = leaves.drop("block").select("*", F.lit("").alias("subroot"), none.alias("left"), none.alias("right")).schema
    return leaves.groupBy(manifest.group, "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(look_up, schema)


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(F.arrays_zip(left.alias("l"), right.alias("r")), leaf, lambda node, s: F.sha2(F.concat(s["l"], node, s["r"]), 256))


def check_copies(rows: DataFrame, fields: list[str], copied: dict[str, str], group: str, order: list[str]) -> DataFrame:
    """Check copies of rows against the manifest of the originals.

    ``copied`` names, for fields that were copied, the column that holds the copy. Returns the
    columns of ``order`` with ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest of all siblings on the
    way up), ``folded_root`` (where the copy leads) and ``verified``. Nulls are values like any
    other; repeated rows are leaves of their own; an empty table gives no rows.
    """
    seen = row_digest([F.col(copied.get(f, f)) for f in fields])
    names = list(dict.fromkeys([group, *order]))
    manifest = build_manifest(rows.select(*names, row_digest([F.col(f) for f in fields]).alias("leaf"), seen.alias("copy")), group, order)
    siblings_up = F.flatten(F.zip_with("left", "right", lambda l, r: F.array(l, r)))
    found = prove(manifest).withColumn("folded_root", folded(F.col("copy"), F.col("left"), F.col("right")))
    root = F.lit(manifest.root).cast("string")
    return found.select(
        *order, "leaf", "subroot", root.alias("root"), F.sha2(F.array_join(siblings_up, ""), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified")
    )
