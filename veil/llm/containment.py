"""Find short test items inside long documents by size-partitioned MinHash containment search.

An item is a set of hashed word shingles. A document that holds at least 80 % of them
holds one of any ``20 % + 1`` of them, so the smallest hashes of an item, as many as its
size class asks for, are a signature that no such document can miss. Documents are
probed for signature hashes; candidates are verified against the whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5

#: Signatures up to this many hashes (16 bytes each) are broadcast, more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def with_shingles(rows: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of every ``width`` words in a row, without regard to case and signs.

    Null texts and texts with fewer words have none.
    """
    words = F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")

    def runs(w: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) >= width, run).otherwise(F.array().cast("array<long>"))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # As a lambda's argument the hashed words are computed once, not once for every shingle.
    return rows.withColumn("shingles", F.coalesce(F.transform(F.array(hashed), runs)[0], F.array().cast("array<long>"))).drop(text)


def signature(shingles: Column, least: float) -> Column:
    """The smallest hashes of a set, one more than a holder of the share ``least`` can lack in its size class."""
    size = F.size(shingles)
    most = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(size, F.lit(1)))))
    return F.slice(F.array_sort(shingles), 1, F.least(size, (F.floor(most * F.lit(1 - least) + 1e-9) + 1).cast("int")))


def find_contained(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the share ``containment`` >= ``least`` of the item's shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; further columns
    are left out, and so are rows without id. Items with fewer than five words have no
    shingles and are never found. Repeated rows count once; of several texts with one id
    the best match counts. No documents or no items give no rows.
    """
    sets = with_shingles(items.where("item_id is not null").select("item_id", "text")).select("item_id", F.array_distinct("shingles").alias("item"))
    sets = sets.where("size(item) > 0")
    probes = sets.select("item_id", F.explode(signature(F.col("item"), least)).alias("hash")).distinct()
    if probes.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        probes = F.broadcast(probes)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    hits = with_shingles(texts).select("doc_id", F.explode("shingles").alias("hash")).join(probes, "hash")
    candidates = hits.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(F.collect_list("item_id").alias("items"))
    held = with_shingles(texts.join(candidates, "doc_id")).withColumn("item_id", F.explode("items")).drop("items")
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    return held.join(sets, "item_id").select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= least).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
