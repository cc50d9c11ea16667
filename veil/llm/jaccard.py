"""Group documents by the Jaccard similarity of their word shingles, with adaptive multi-match prefixes.

Shingles are put into one order for all documents, the rarest first. Two documents above
the threshold share a shingle within a short prefix of each; if both prefixes are longer by
``m - 1``, they share at least ``m``, so the ``m - 1`` most common ones need not be looked up.
Each document takes the ``m`` at which its lookups and the expected verifications cost least,
and a pair is verified when it shares that many.

Copies are folded into one row before the join. Then every document is compared with the
most typical one of each of its lists, and those that stay apart from it with the next one,
which joins most groups of near copies at a cost linear in their size; only pairs that are
still in different groups are joined after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from veil.llm.components import components
from veil.llm.shingles import shingle_set
from veil.session import ensure_checkpoint_dir

#: How many shared shingles a document may ask for.
LEVELS = (1, 3, 6)
#: Cost of verifying a pair, in steps of a list scan.
VERIFY_COST = 40
#: A shingle is looked at as frequent when so many documents of one batch have it.
FREQUENT_IN_BATCH = 6
#: Frequent shingles are in at least this share of all documents, which bounds their number
#: by the mean size of a document divided by the share.
FREQUENT_SHARE = 0.0001
#: Documents are compared with typical ones again while this share of those compared finds a new link.
JOINED_SHARE = 0.01
#: Ids of documents to verify (8 bytes each) are broadcast up to this number; for more, texts are shuffled.
BROADCAST_IDS = 2_000_000


def frequent_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in many documents, sorted, and the place of each in order of frequency."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, width) for t in frame["text"]]
            values, n = np.unique(np.concatenate([*sets, np.empty(0, np.int64)]), return_counts=True)
            often = n >= FREQUENT_IN_BATCH
            yield pd.DataFrame({"shingle": values[often], "n": n[often]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= docs.count() * FREQUENT_SHARE).orderBy("shingle").toPandas()
    places = np.lexsort((found["shingle"], found["n"])).argsort()
    return found["shingle"].to_numpy(np.int64), places.astype(np.int64)


#: Columns with 256 bits that tell for each of as many hash classes whether a set has an odd number in it.
PARITY = [f"parity_{i}" for i in range(4)]


def parity(shingles: np.ndarray) -> np.ndarray:
    """Each shingle in just one of two sets changes one bit, so differing bits bound how far the sets are apart."""
    return np.packbits(np.bincount(shingles & 255, minlength=256) % 2 == 1).view(np.int64)


#: What bounds the overlap of two sets without looking at them.
ABOUT = ["n", "alone", "complete", *PARITY]


def needed(n, percent: int):
    """The least overlap of a set of ``n`` with any set that is similar enough."""
    return (n * percent + 99) // 100


def with_prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` shingles, a ``digest`` and the parity of the set, and its ``prefix`` with the rarest shingles first.

    ``rare`` counts the shingles of the whole set that are not frequent; they come before all others.
    """
    frequent, places = frequent_shingles(docs, width)

    def prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        size = len(shingles) - needed(len(shingles), percent) + LEVELS[-1]
        at = np.searchsorted(frequent, shingles)
        often = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
        rare = shingles[~often]
        ordered = rare if len(rare) >= size else np.concatenate([rare, shingles[often][np.argsort(places[at[often]])]])
        return ordered[:size], len(rare)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, width) for t in frame["text"]]
            prefixes = [prefix(s) for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].astype("Int64"),
                    "n": [len(s) for s in sets],
                    "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
                    "rare": [rare for _, rare in prefixes],
                    "prefix": [first for first, _ in prefixes],
                }
                | dict(zip(PARITY, np.array([parity(s) for s in sets], np.int64).reshape(-1, 4).T))
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        describe, "doc_id long, n long, digest binary, rare long, prefix array<long>, " + ", ".join(f"{c} long" for c in PARITY)
    )


def shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each ``doc``'s prefix that other documents have in theirs, and the level ``m`` it asks for.

    Two similar documents share a shingle of their shortest prefixes; documents that share none are left out.
    ``alone`` counts the rare shingles of the shortest prefix that no other prefix has. They are missing in
    every ``complete`` document, whose prefix holds all its rare shingles. Others may have them behind their prefix.
    """
    spread = sets.select("doc", "n", "rare", F.size("prefix").alias("size"), F.posexplode("prefix").alias("at", "key"))
    shared = spread.join(spread.groupBy("key").agg(F.count("*").alias("held_by")).where("held_by > 1"), "key")
    lists = shared.groupBy("doc", "n", "rare", "size").agg(F.array_sort(F.collect_list(F.struct("held_by", "key", "at"))).alias("keys"))
    cost = lambda m: F.aggregate(looked_up(F.lit(m), percent), F.lit(0).cast("long"), lambda total, k: total + k["held_by"]) * (1 + VERIFY_COST / m)
    choices = [F.when(overlap(percent) >= m, F.struct(cost(m).alias("cost"), F.lit(m).alias("m"))) for m in LEVELS]
    first = F.filter("keys", lambda k: k["at"] <= F.col("n") - overlap(percent))
    alone = F.least("rare", F.col("n") - overlap(percent) + 1) - F.size(F.filter(first, lambda k: k["at"] < F.col("rare")))
    chosen = lists.where(F.size(first) > 0).withColumns({"m": F.least(*choices)["m"], "alone": alone, "complete": F.col("rare") <= F.col("size")})
    return chosen.drop("rare", "size").join(sets.select("doc", *PARITY), "doc")


def overlap(percent: int) -> Column:
    return F.floor((F.col("n") * percent + 99) / 100)


def within(m: Column, percent: int) -> Column:
    """Shared shingles, the rarest first, in the prefix that is long enough for ``m`` matches."""
    return F.filter("keys", lambda k: k["at"] < F.col("n") - overlap(percent) + m)


def looked_up(m: Column, percent: int) -> Column:
    keys = within(m, percent)
    return F.slice(keys, F.lit(1), F.greatest(F.size(keys) - m + 1, F.lit(0)))


def _possible(percent: int) -> Column:
    """Whether ``doc`` and ``b`` can be similar enough, by their sizes, what each is known to have alone, and their parities."""
    both = F.col("n") + F.col("other_n")
    missing = lambda alone, complete: F.when(F.col(complete), F.col(alone)).otherwise(0)
    most = F.least(F.col("n") - missing("alone", "other_complete"), F.col("other_n") - missing("other_alone", "complete"))
    apart = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in PARITY])
    return (most * 100 >= (both - most) * percent) & (apart * (100 + percent) <= both * (100 - percent))


def _enough(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``a`` and ``b`` that may be similar and share as many prefix shingles as ``a`` asks for."""
    keys = lambda m: F.transform(within(m, percent), lambda k: k["key"])
    own = lists.select(F.col("doc").alias("a"), "m", *ABOUT, keys(F.col("m")).alias("keys_a"))
    other = lists.select(F.col("doc").alias("b"), *_other(ABOUT), *[keys(F.lit(m)).alias(f"keys_{m}") for m in LEVELS])
    at_level = F.coalesce(*[F.when(F.col("m") == m, F.col(f"keys_{m}")) for m in LEVELS])
    both = pairs.distinct().join(own, "a").join(other, "b").where(_possible(percent))
    return both.where(F.size(F.array_intersect("keys_a", at_level)) >= F.col("m")).select("a", "b")


def _other(columns: list[str]) -> list[Column]:
    return [F.col(c).alias(f"other_{c}") for c in columns]


def _grouped(docs: DataFrame, links: list[DataFrame]) -> DataFrame:
    """``docs`` with the ``group`` that each ``doc`` has by the links found so far."""
    groups = components(reduce(DataFrame.union, links)).toDF("doc", "group")
    return docs.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))


def links_to_typical(lists: DataFrame, docs: DataFrame, width: int, percent: int) -> list[DataFrame]:
    """Links between documents and typical ones of their lists, at a cost linear in the length of the lists.

    The typical document of a list is that with the fewest shingles of its own. Each round leaves out
    the documents in its group, so that the next round compares the others with another one.
    """
    links, least = [], lists.count() * JOINED_SHARE
    left = lists.select("doc", "alone", F.explode(looked_up(F.col("m"), percent)["key"]).alias("key"))
    while True:
        heads = left.groupBy("key").agg(F.min(F.struct("alone", "doc"))["doc"].alias("b"))
        pairs = left.join(heads, "key").where("doc <> b").select(F.col("doc").alias("a"), "b")
        links.append(verified(_enough(pairs, lists, percent), docs, width, percent).checkpoint())
        if links[-1].select("a").distinct().count() <= least:
            return links
        known = _grouped(heads.withColumnRenamed("b", "doc"), links).select("key", F.col("group").alias("head_group"))
        left = _grouped(left, links).join(known, "key").where("group <> head_group").select("doc", "alone", "key").checkpoint()


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").checkpoint()
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep, known = [], {}
            for a, b, x, y in frame[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                if b not in known:
                    known = {b: shingle_set(y, width)}
                s, t = shingle_set(x, width), known[b]
                common = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * common >= percent * (len(s) + len(t) - common))
            yield frame.loc[keep, ["a", "b"]]

    return both.mapInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a group is everything reachable by links and is
    named by its smallest id. A text with fewer words is one shingle. Null and blank texts
    link with nothing, and neither do rows without id, whose ``component_id`` is null.
    Repeated rows are returned each; texts that share an id share its group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = with_prefixes(docs, width, percent).checkpoint()
    usable = sets.where("n > 0 and doc_id is not null")
    first = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "n", "rare", "prefix", *PARITY)).alias("s"))
    lists = shared_prefixes(first.select(F.col("s.doc_id").alias("doc"), "s.n", "s.rare", "s.prefix", *[f"s.{c}" for c in PARITY]), percent).checkpoint()
    links = links_to_typical(lists, docs, width, percent)

    levels = F.array(*[F.struct(F.lit(m).alias("level"), looked_up(F.lit(m), percent).alias("keys")) for m in LEVELS])
    entries = _grouped(lists, links).select("doc", "group", "m", *ABOUT, F.explode(levels).alias("e"))
    entries = entries.select("doc", "group", "m", *ABOUT, "e.level", F.explode("e.keys.key").alias("key"))
    several = entries.groupBy("level", "key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.col("level") == F.col("m")).alias("asked"))
    left = entries.join(several.where("low < high and asked").select("level", "key"), ["level", "key"]).checkpoint()
    right = left.select("level", "key", F.col("doc").alias("b"), *_other(["group", *ABOUT]))
    apart = left.where("level = m").join(right, ["level", "key"]).where((F.col("doc") > F.col("b")) & (F.col("group") != F.col("other_group")) & _possible(percent))
    links.append(verified(_enough(apart.select(F.col("doc").alias("a"), "b"), lists, percent), docs, width, percent))

    groups = components(reduce(DataFrame.union, links)).toDF("doc", "component")
    named = usable.groupBy("digest").agg(F.min("doc_id").alias("doc")).join(groups, "doc", "left").select("digest", F.coalesce("component", "doc").alias("component"))
    own = sets.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.expr("n > 0 and doc_id is not null"), F.col("digest")).alias("digest"))
    return own.join(named, "digest", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
