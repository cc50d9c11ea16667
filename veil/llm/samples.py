"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, picked by a hash of their id: ``doc_id``, ``text`` and ``columns``.

    Rows that lack an id or one of the labels are left out; of several label rows for one
    document the highest values count, of several texts the first in order. The picked
    labels are broadcast, which ``rows`` bounds.
    """
    known = labels.dropna(subset=["doc_id", *columns]).groupBy("doc_id").agg(*[F.max(c).alias(c) for c in columns])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), *[F.first(c).alias(c) for c in columns])
