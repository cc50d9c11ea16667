"""Prepare a corpus for training: drop toxic documents, near copies and benchmark leaks, hide personal data, mix sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veil.llm import jobs
from veil.llm.jaccard import similar_documents
from veil.llm.containment import find_contained
from veil.session import work_path
from veil.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain does not reject; a document without id is scored like any other but stays."""
    scores = jobs.toxicity_of(docs, read_table(spark, folder, "labels"))
    return docs.join(scores.where("toxic > 0.5").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its five-word shingles."""
    copies = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contained(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses."""
    return jobs.keyed_pseudonyms(docs).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents to read for training, whole, with their number of tokens and how often each is read."""
    chosen = jobs.mixture_of(docs).select("doc_id", "n_tokens", "epochs").dropDuplicates(["doc_id"])
    return docs.join(chosen, "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("pseudonyms", with_pseudonyms),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
