"""Toxicity categories predicted one after the other by a chain of linear models.

A model sees the marks of a text (its words and their beginnings, so that inflected
forms count) and the probabilities of the categories before its own. While fitting,
those probabilities come from models that did not see the document; a later model
thus learns from predictions as unsure as the ones it will get.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from veil.llm.samples import labelled_sample
from veil.session import ensure_checkpoint_dir

BEGINNINGS = (4, 5, 6, 7)

#: Tasks of each of the many short jobs that fit a model to the bounded sample; up to four need no shuffle.
FIT_TASKS = 4


def words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def word_marks(word: str) -> tuple[str, ...]:
    """A word without the signs around it, and its first letters followed by ``*``."""
    word = word.strip("!?.,;:*#&%$\"'()|")
    return word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)


def place_finder(vocabulary: list[str]) -> Callable[[str | None], list[int]]:
    """A function that gives the sorted places in ``vocabulary`` of a text's marks; it remembers words it has met."""
    index = {m: i for i, m in enumerate(vocabulary)}
    known = lru_cache(1 << 16)(lambda word: tuple(index[m] for m in word_marks(word) if m in index))
    return lambda text: sorted(set(chain.from_iterable(map(known, words(text)))))


def telling_marks(sample: DataFrame, categories: list[str], most: int) -> list[str]:
    """The ``most`` marks per category whose share differs most between its documents and the others.

    A mark that only one document has tells nothing about others and is left out.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, by = Counter(), [Counter() for _ in categories]
        known = lru_cache(1 << 16)(word_marks)
        for frame in frames:
            for text, *flags in frame[["text", *categories]].itertuples(index=False):
                found = set(chain.from_iterable(map(known, words(text))))
                total.update(found)
                for flag, counter in zip(flags, by):
                    if flag:
                        counter.update(found)
        seen = list(total)
        if seen:
            yield pd.DataFrame({"mark": seen, "n": [total[m] for m in seen]} | {f"c{i}": [c[m] for m in seen] for i, c in enumerate(by)})

    schema = ", ".join(["mark string", "n long", *(f"c{i} long" for i in range(len(categories)))])
    counts = sample.mapInPandas(count, schema).groupBy("mark").agg(F.sum("n").alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(categories))]).where("n > 1").checkpoint()
    rows, *positive = sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    found: set[str] = set()
    for i, ones in enumerate(positive):
        if ones and ones < rows:
            gap = F.abs(F.col(f"c{i}") / ones - (F.col("n") - F.col(f"c{i}")) / (rows - ones))
            spread = F.sqrt(F.col("n") / rows * (1 - (F.col("n") - 0.5) / rows))
            found |= {r["mark"] for r in counts.orderBy((gap / spread).desc(), "mark").limit(most).collect()}
    return sorted(found)


def _as_model(fitted: LogisticRegression, width: int) -> tuple[np.ndarray, float]:
    return np.asarray(fitted.coefficients.toArray()[:width]), float(np.clip(fitted.intercept, -12, 12))


def fit_chain(sample: DataFrame, categories: list[str], most_marks: int = 1500, folds: int = 3) -> tuple[list[str], list[tuple[np.ndarray, float]]]:
    """Fit one model per category, in order; ``sample`` is bounded and has ``doc_id``, ``text`` and 0/1 categories.

    Returns the marks used and, per category, the weights (those of the marks, then those of
    earlier categories) and the intercept. A category that no document or every document
    has gets a constant; so do all for an empty sample.
    """
    ensure_checkpoint_dir(sample.sparkSession)
    sample = sample.repartition(6, "doc_id").checkpoint()
    vocabulary = telling_marks(sample, categories, most_marks)
    width = max(1, len(vocabulary)) + len(categories)

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = place_finder(vocabulary)
        for frame in frames:
            yield frame[["doc_id", *categories]].assign(places=pd.Series([find(t) for t in frame["text"]], frame.index, object))

    features = F.udf(lambda at: SparseVector(width, at, [1.0] * len(at)), VectorUDT())
    found = sample.mapInPandas(places, sample.drop("text").select("doc_id", *categories, F.array().cast("array<int>").alias("places")).schema)
    rows = found.select(features("places").alias("x"), F.pmod(F.xxhash64("doc_id"), F.lit(folds)).alias("fold"), *[F.col(c).cast("double") for c in categories]).checkpoint().coalesce(FIT_TASKS)
    learner = LogisticRegression(featuresCol="x", regParam=0.001, maxIter=25, standardization=False)
    count, *ones = rows.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    models = []
    for i, category in enumerate(categories):
        if not count or ones[i] in (0, count):
            models.append((np.zeros(width), 12.0 if count and ones[i] else -12.0))
            continue
        learner = learner.copy({learner.labelCol: category})
        later = i + 1 < len(categories)
        seen = [rows, *[rows.where(F.col("fold") != fold) for fold in range(folds) if later]]
        whole, *without_fold = [_as_model(learner.fit(part), width) for part in seen]
        models.append(whole)
        if later:
            rows = rows.withColumn("x", _with_earlier(without_fold, len(categories), i)("x", "fold")).checkpoint().coalesce(FIT_TASKS)
    return vocabulary, models


def _with_earlier(without_fold: list[tuple[np.ndarray, float]], categories: int, at: int):
    """Put the probability of category ``at``, by the model that has not seen the row's fold, into its place behind the marks."""

    @F.udf(VectorUDT())
    def put(x: SparseVector, fold: int) -> SparseVector:
        weights, bias = without_fold[fold]
        p = 1 / (1 + math.exp(-max(-50.0, min(50.0, bias + float(weights[x.indices] @ x.values)))))
        place = x.size - categories + at
        return SparseVector(x.size, sorted([*zip(x.indices.tolist(), x.values.tolist()), (place, p)]))

    return put


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 20_000) -> DataFrame:
    """Probability of every category for the whole text of every row of ``docs``: ``doc_id`` and one column per category.

    At most ``sample_rows`` labelled documents are used to fit. A null text counts as an
    empty one, repeated rows are scored each, no rows give no rows.
    """
    vocabulary, models = fit_chain(labelled_sample(docs, labels, categories, sample_rows), categories)
    first = max(1, len(vocabulary))
    table = np.array([w[:first] for w, _ in models]).T

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = place_finder(vocabulary)
        for frame in frames:
            sums = np.array([table[np.array(find(t), int)].sum(0) for t in frame["text"]]).reshape(len(frame), len(models))
            out = np.zeros_like(sums)
            for i, (weights, bias) in enumerate(models):
                total = sums[:, i] + bias + out[:, :i] @ weights[first : first + i]
                out[:, i] = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64")} | {c: out[:, i] for i, c in enumerate(categories)})

    schema = StructType([docs.select(F.col("doc_id").cast("long")).schema["doc_id"], *(StructField(c, DoubleType()) for c in categories)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, schema)
