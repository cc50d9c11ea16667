"""Connected components of a table of links, without a group held in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.session import ensure_checkpoint_dir


def _settled(up: DataFrame) -> bool:
    """Whether every child has one parent, which is no child itself."""
    end = lambda of, below: F.struct(F.col(of).alias("node"), F.lit(below).alias("below"), F.lit(1 - below).alias("above"))
    ends = F.array(end("child", 1), end("parent", 0))
    roles = up.select(F.explode(ends).alias("e")).groupBy("e.node").agg(F.sum("e.below").alias("below"), F.max("e.above").alias("above"))
    return roles.where("below + above > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has long columns ``a`` and ``b``; loops, repeats and both directions
    are fine, and a link with a null end is ignored. Returns ``id`` and
    ``component`` for ids that have a link; no links give no rows.

    Links that already lead straight to the smallest ids need no round. Each round
    points every id to the smallest id next to it, first for larger and then for smaller
    neighbours, so the number of rounds grows with the logarithm of the longest chain. A round is written to the checkpoint folder, which keeps the
    plan short and lets a lost executor's share be read again.
    """
    ensure_checkpoint_dir(links.sparkSession)
    up = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
        .checkpoint()
    )
    while not _settled(up):
        both = up.select("child", "parent").union(up.select(F.col("parent"), F.col("child"))).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
        large = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("near").alias("node"), "low"))).alias("s"))
            .select(F.col("s.node").alias("child"), F.col("s.low").alias("parent"))
            .where("child <> parent")
            .distinct()
        )
        up = small.checkpoint()
    roots = up.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct()
    return up.select(F.col("child").alias("id"), F.col("parent").alias("component")).union(roots)
