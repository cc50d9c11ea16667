"""Choose how often each document is read so that sources reach target weights.

A token budget flows down a tree of, for example, domain, language and source. A branch
that has too little text passes what it cannot use to its siblings; only when they are
full too does the branch above hand on less. Each leaf then reads its documents in
seeded order, whole epochs first and then the beginning of one more, up to and with
the document in which its budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veil.session import ensure_checkpoint_dir

BLOCK_BITS = 12


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float) -> DataFrame:
    """Add ``budget`` to ``leaves``, one row per leaf with the ``levels`` and its ``capacity``.

    ``weights`` gives, by level, the weight of a branch among its siblings; 1 where it is
    silent. No branch gets more than its capacity, and ``total`` is used up unless all are full.
    Leaves below a branch of weight 0 are left out.
    """
    for level in levels:
        if none := [name for name, weight in weights.get(level, {}).items() if not weight]:
            leaves = leaves.where(~F.col(level).isin(*none))
    given = leaves.agg(F.least(F.lit(float(total)), F.sum("capacity")).alias("budget"))
    nodes = None
    for k, level in enumerate(levels):
        above = list(levels[:k])
        children = leaves.groupBy(*above, level).agg(F.sum("capacity").alias("capacity"))
        children = children.join(nodes, above) if above else children.crossJoin(F.broadcast(given))
        known = weights.get(level, {})
        table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair]) if known else None
        weight = F.coalesce(F.try_element_at(table, F.col(level)), F.lit(1.0)) if known else F.lit(1.0)
        children = children.withColumn("weight", weight.cast("double"))
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        earlier = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = lambda of, whole: whole - F.coalesce(F.sum(of).over(earlier), F.lit(0.0))
        rate = left("capacity", F.col("budget")) / left("weight", F.sum("weight").over(siblings))
        open_rate = F.max(F.when(F.col("capacity") > F.col("weight") * F.col("rate"), F.col("rate"))).over(siblings)
        nodes = (
            children.withColumn("rate", rate)
            .withColumn("rate", open_rate)
            .select(*above, level, F.least("capacity", F.coalesce(F.col("weight") * F.col("rate"), F.col("capacity"))).alias("budget"))
        )
    return leaves.join(nodes, list(levels))


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float | None = None, most_epochs: int = 4, seed: int = 1) -> DataFrame:
    """The documents to read, with ``n_tokens`` and ``epochs``, the times each is read.

    ``docs`` has ``doc_id``, ``text`` and the string columns ``levels``. ``total`` is the token
    budget (words between blanks), by default as many as there are; no document is read more
    than ``most_epochs`` times. The document in which a leaf's budget ends is read whole, so a leaf
    with a budget is never empty and exceeds it by less than one document. A null level is the
    branch ``unknown``; a branch of weight 0 is not read at all. Texts without words and documents
    beyond the budget are not returned; repeated rows are chosen each by itself.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = {f"level_{i}": c for i, c in enumerate(levels)}
    levels, weights = [*names], {own: weights.get(c, {}) for own, c in names.items()}
    branch = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(own) for own, c in names.items()]
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), "")).cast("long")
    rows = docs.select("doc_id", *branch, words.alias("n_tokens")).where("n_tokens > 0").checkpoint()
    sizes = rows.groupBy(*levels).agg(F.sum("n_tokens").cast("double").alias("size")).withColumn("capacity", F.col("size") * most_epochs)
    total = total if total is not None else rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    plan = share_budget(sizes, levels, weights, total).select(
        *levels, F.floor(F.col("budget") / F.col("size") + 1e-9).alias("full"), F.greatest(F.lit(0.0), F.expr("round(budget - floor(budget / size + 1e-9) * size, 3)")).alias("rest")
    )
    ranked = (
        rows.join(plan, list(levels))
        .withColumn("place", F.xxhash64(F.lit(seed), "full", "doc_id"))
        .withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))
        .checkpoint()
    )
    totals = ranked.groupBy(*levels, "block").agg(F.sum("n_tokens").alias("in_block"))
    before = Window.partitionBy(*levels).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.join(totals.withColumn("before", F.coalesce(F.sum("in_block").over(before), F.lit(0))), [*levels, "block"])
    cut = "before < rest and before + in_block > rest"
    inside = Window.partitionBy(*levels, "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_cut = placed.where(cut).withColumn("more", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens") < F.col("rest"))
    chosen = placed.where(f"not ({cut})").withColumn("more", F.expr("before + in_block <= rest")).unionByName(at_cut)
    return chosen.withColumn("epochs", F.col("full") + F.col("more").cast("long")).where("epochs > 0").select("doc_id", *levels, "n_tokens", "epochs").withColumnsRenamed(names)
