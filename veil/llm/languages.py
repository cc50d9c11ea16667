"""Tell the languages of a text and their shares from its letter sequences.

Each language is a distribution over short byte sequences of letters, learnt from labelled
texts. A document is taken as a mixture: expectation maximisation finds the shares of a set
of languages under which its sequences are likeliest. The set starts with the best single
language and takes in another only while that raises the likelihood by more than a penalty,
which grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letter sequences are counted in so many buckets, which bounds a model to half a megabyte a language.
BUCKETS = 1 << 16
#: Most languages that are learnt, those with the most documents first.
LANGUAGES = 200
#: About how many documents of a language are read for it.
SAMPLE = 5000
#: Added to every count, so that an unseen sequence rules no language out.
SMOOTHING = 0.1
#: A further language must add so much log likelihood for each doubling of the text's sequences.
PENALTY = 4.0
STEPS = 30
UNKNOWN = "und"

#: Bytes as they are counted: everything in ASCII that is no letter is a blank.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Names of the languages, and the probability of each bucket (rows) in each of them (columns)."""

    names: list[str]
    chances: np.ndarray


def letter_runs(text: str) -> np.ndarray:
    """Buckets of all runs of three bytes in a text in lower case, blanks before and after each word included."""
    b = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "ignore"), np.uint8)]
    b = b[np.r_[True, (b[1:] != 32) | (b[:-1] != 32)]]
    runs = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def fit(docs: DataFrame) -> Model:
    """Learn languages from ``text`` and ``lang`` of ``docs``; rows without either are ignored.

    Of each language about ``SAMPLE`` documents are read, picked by a hash of their text; their
    counts are summed before they reach the driver, at most ``BUCKETS`` a language.
    """
    known = docs.select("text", "lang").dropna()
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    picked = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("count") < F.lit(SAMPLE << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(letter_runs(text), minlength=BUCKETS)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": found, "n": total[found]})

    counts = picked.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[counts["bucket"], np.searchsorted(names, counts["lang"]) if names else []] += counts["n"]
    return Model(names, (table / table.sum(axis=0)).astype(np.float32))


def shares(runs: np.ndarray, chances: np.ndarray) -> dict[int, float]:
    """The languages of a text, as columns of ``chances``, with their shares; they sum to one."""
    seen = np.bincount(runs, minlength=BUCKETS)
    buckets = np.flatnonzero(seen)
    n, likely = seen[buckets].astype(float), chances[buckets].astype(float)
    single = n @ np.log(likely)
    chosen, part = [int(single.argmax())], np.ones(1)
    best, total = single.max(), n.sum()
    while len(chosen) < chances.shape[1]:
        # How much the likelihood rises with a first small share of each further language.
        slope = (n / (likely[:, chosen] @ part)) @ likely
        slope[chosen] = 0
        further = [*chosen, int(slope.argmax())]
        if slope.max() <= total:
            break
        trial = np.append(part * 0.8, 0.2)
        x = likely[:, further]
        for _ in range(STEPS):
            after = trial * ((n / (x @ trial)) @ x) / total
            moved, trial = np.abs(after - trial).max(), after
            if moved < 1e-3:
                break
        reached = n @ np.log(x @ trial)
        if reached - best <= PENALTY * np.log2(total + 1):
            break
        chosen, part, best = further, trial / trial.sum(), reached
    return dict(zip(chosen, part.tolist()))


def tell_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the largest share of each text, ``score``, that share, and ``lang_shares``.

    A null text, a text without a letter, and any text if no language was learnt, is ``und``
    with score 0 and no shares. Columns of these names in ``docs`` are replaced.
    """
    names, chances = model.names, docs.sparkSession.sparkContext.broadcast(model.chances)

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def mixture(texts: pd.Series) -> pd.Series:
        found = [shares(letter_runs(t), chances.value) if t is not None else {} for t in texts]
        return pd.Series([[{"lang": names[k], "share": s} for k, s in sorted(f.items(), key=lambda i: -i[1])] for f in found])

    readable = F.col("text").rlike("\\p{L}") if names else F.lit(False)
    told = docs.withColumn("lang_shares", mixture(F.when(readable, F.col("text"))))
    first = F.try_element_at("lang_shares", F.lit(1))
    return told.withColumn("lang_pred", F.coalesce(first["lang"], F.lit(UNKNOWN))).withColumn("score", F.coalesce(first["share"], F.lit(0.0)))
