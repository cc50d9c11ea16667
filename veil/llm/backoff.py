"""Score texts with a Katz backoff model of word pairs learnt from the corpus itself.

Counts are discounted by Good-Turing; what a context loses is given to the words not seen
after it, in proportion to their own probability, with weights that make every context
sum to one exactly. The model is as large as the corpus, so it is never held in one place:
documents are coded in slices, a slice asks for the totals of the words and pairs it holds,
and tasks that each own a share of the hashed keys add up and answer. Arrays travel instead
of rows, and a word as common as "the" is one key per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.llm.shingles import hashes_of, mixed, words_of
from veil.session import work_path

#: Tokens of a slice; a longer document is a slice of its own.
SLICE = 1_000_000
#: Counts above this are taken as they are.
TRUSTED = 5
START, END = np.uint64(1), np.uint64(2)
WORDS, PAIRS, CONTEXTS = "words", "pairs", "contexts"

#: Long columns travel packed, see :func:`pack`.
CODED = "slice long, doc_id array<long>, held_out array<boolean>, size array<int>, word binary, token binary"
ASKED = "kind string, part int, slice long, key binary, value binary"
ANSWERED = "kind string, part int, slice long, total binary, own binary, tally array<double>"


def pack(values: np.ndarray) -> bytes:
    """Compress an array with all first bytes of its values in front, then all second bytes and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1) if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel() if data else np.empty(0, kind)


def encode(frames: Iterator[pd.DataFrame], slice_size: int) -> Iterator[pd.DataFrame]:
    """Slices of documents as numbers: the distinct words, and every token's place among them."""
    rows, held, parts, tokens, made = [], [], [], 0, 0

    def coded() -> pd.DataFrame:
        words, token = np.unique(np.concatenate(parts), return_inverse=True)
        name = (TaskContext.get().partitionId() << 32) + made
        sizes = np.array([len(p) for p in parts], np.int32)
        return pd.DataFrame({"slice": [name], "doc_id": [rows], "held_out": [held], "size": [sizes], "word": [pack(np.diff(words, prepend=np.uint64(0)))], "token": [pack(token.astype(np.int32))]})

    for frame in frames:
        for doc_id, out, text in frame[["doc_id", "held_out", "text"]].itertuples(index=False):
            rows.append(None if pd.isna(doc_id) else int(doc_id))
            held.append(bool(out))
            parts.append(np.concatenate([[START], hashes_of(words_of(text)) | np.uint64(4), [END]]).astype(np.uint64))
            tokens += len(parts[-1])
            if tokens >= slice_size:
                yield coded()
                rows, held, parts, tokens, made = [], [], [], 0, made + 1
    if rows:
        yield coded()


class Slice:
    """One slice as arrays: tokens (ends included, starts left out), the word before each, and the distinct pairs."""

    def __init__(self, row) -> None:
        self.word, token, size = np.cumsum(unpack(row.word, np.uint64), dtype=np.uint64).view(np.int64), unpack(row.token, np.int32), np.asarray(row.size)
        doc = np.repeat(np.arange(len(size)), size)
        first = np.zeros(len(token), bool)
        first[np.cumsum(size) - size] = True
        self.doc, self.now, self.before = doc[~first], token[~first], np.roll(token, 1)[~first]
        self.learnt = ~np.asarray(row.held_out, bool)[self.doc]
        codes, self.pair = np.unique(self.before.astype(np.int64) * len(self.word) + self.now, return_inverse=True)
        self.pair_before, self.pair_now = codes // len(self.word), codes % len(self.word)

    def pair_keys(self) -> np.ndarray:
        word = self.word.view(np.uint64)
        return mixed(word[self.pair_before], word[self.pair_now]).view(np.int64)


def dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by part and value, and where each part ends."""
    part = ((keys.view(np.uint64) >> np.uint64(3)) % np.uint64(parts)).astype(np.int64)
    return np.lexsort((keys.view(np.uint64), part)), np.cumsum(np.bincount(part, minlength=parts))


def ask(name: int, kind: str, keys: np.ndarray, values: np.ndarray, parts: int) -> pd.DataFrame:
    """One row for each part that has keys: the keys as steps from one to the next, and their columns of values."""
    order, ends = dealt(keys, parts)
    spans = [(part, i, j) for part, (i, j) in enumerate(zip([0, *ends[:-1]], ends)) if i < j]
    keys, values = keys[order].view(np.uint64), values[order].reshape(len(keys), -1)
    return pd.DataFrame(
        {
            "kind": kind,
            "part": [part for part, _, _ in spans],
            "slice": name,
            "key": [pack(np.diff(keys[i:j], prepend=np.uint64(0))) for _, i, j in spans],
            "value": [pack(values[i:j].T.ravel()) for _, i, j in spans],
        }
    )


def weights(seen: np.ndarray, left: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """What the counts after a context are divided by, and the factor of the words not seen after it.

    ``seen`` and ``left`` are the context's count before and after discounts, ``shares`` the probability that the words seen after it have alone.
    """
    whole = np.where(seen - left > 1e-9 * seen, seen, seen + 1)
    return np.stack([whole, np.where(seen > 0, (1 - left / whole) / np.maximum(1 - shares, 1e-300), 1.0)])


def answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the values of equal keys of all slices; ``own`` marks one holder of each pair that has a count.

    Contexts are answered with their :func:`weights`.
    """
    steps = [unpack(k, np.uint64) for k in rows["key"]]
    keys = np.concatenate([np.cumsum(k, dtype=np.uint64) for k in steps])
    width = 3 if rows["kind"].iloc[0] == CONTEXTS else 1
    values = np.concatenate([unpack(v, np.float64).reshape(width, -1) for v in rows["value"]], 1)
    distinct, at = np.unique(keys, return_inverse=True)
    sums = np.stack([np.bincount(at, v, len(distinct)) for v in values])
    held = np.flatnonzero(values[0] > 0)
    own = np.zeros(len(keys), bool)
    own[held[np.unique(at[held], return_index=True)[1]]] = True
    counts = sums[0][sums[0] > 0]
    tally = [float((counts == r).sum()) for r in range(1, TRUSTED + 2)] + [float(len(counts)), float(counts.sum())]
    kind = rows["kind"].iloc[0]
    sums = weights(*sums) if kind == CONTEXTS else sums
    ends = np.cumsum([len(k) for k in steps])
    spans = list(zip([0, *ends[:-1]], ends))
    return rows[["kind", "part", "slice"]].assign(
        total=[pack(sums[:, at[i:j]].ravel()) for i, j in spans],
        own=[pack(own[i:j]) if kind == PAIRS else b"" for i, j in spans],
        tally=[tally] + [[0.0] * len(tally)] * (len(rows) - 1),
    )


def answered(rows: pd.DataFrame, kind: str, keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals or weights (a row for each column of values) and, for pairs, ownership in the order of ``keys``."""
    rows = rows[rows["kind"] == kind].sort_values("part")
    order, _ = dealt(keys, parts)
    width = 2 if kind == CONTEXTS else 1
    total, own = np.empty((width, len(keys))), np.zeros(len(keys), bool)
    total[:, order] = np.concatenate([unpack(t, np.float64).reshape(width, -1) for t in rows["total"]], 1)
    if kind == PAIRS:
        own[order] = np.concatenate([unpack(o, np.bool_) for o in rows["own"]])
    return total, own


def discounts(tally: np.ndarray) -> np.ndarray:
    """What a count of 1 to ``TRUSTED`` keeps by Good-Turing; half a count less where too few counts are known."""
    r = np.arange(1, TRUSTED + 1)
    n = tally[: TRUSTED + 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        last = (TRUSTED + 1) * n[-1] / n[0]
        kept = ((r + 1) * n[1:] / (r * n[:-1]) - last) / (1 - last)
    return kept if np.all((kept > 0) & (kept < 1)) else (r - 0.5) / r


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Counts after their discount; 0 stays 0."""
    return counts * np.concatenate([[1.0], kept, [1.0]])[np.minimum(counts, TRUSTED + 1).astype(np.int64)]


def word_shares(counts: np.ndarray, tally: np.ndarray) -> np.ndarray:
    """Probability of words by their count; all words never learnt share what the others leave, as one word."""
    kept, n = discounts(tally), tally[-1]
    seen = discounted(counts, kept)
    lost = sum(r * t * (1 - k) for r, t, k in zip(range(1, TRUSTED + 1), tally, kept))
    free = lost if lost > 0 else 1.0
    whole = n if lost > 0 else n + 1
    return np.where(counts > 0, seen, free) / max(whole, 1.0)


def score_backoff(docs: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Score the whole text of every row of ``docs`` (``doc_id``, ``text``, boolean ``held_out``).

    The model learns from the rows that are not held out. Tokens are the words between ASCII
    blanks, A-Z in lower case, and one end; a null text has only the end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learnt), ``train_tokens``,
    ``base_score`` (word counts plus a tenth each) and ``score``, both as log10 probability.
    Repeated rows count and are scored each; if nothing is learnt, every token is unknown.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "backoff")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    slices = kept("slices", docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInPandas(lambda frames: encode(frames, slice_size), CODED))
    parts = max(1, slices.count())

    def ask_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                s = Slice(row)
                yield ask(row.slice, WORDS, s.word, np.bincount(s.now[s.learnt], minlength=len(s.word)).astype(float), parts)
                yield ask(row.slice, PAIRS, s.pair_keys(), np.bincount(s.pair[s.learnt], minlength=len(s.pair_now)).astype(float), parts)

    counts = kept("counts", slices.mapInPandas(ask_counts, ASKED).groupBy("kind", "part").applyInPandas(answer, ANSWERED))
    tallies = {kind: np.zeros(TRUSTED + 3) for kind in (WORDS, PAIRS)}
    for kind, at, n in counts.select("kind", F.posexplode("tally")).groupBy("kind", "pos").agg(F.sum("col")).collect():
        tallies[kind][at] = n
    pair_kept = discounts(tallies[PAIRS])
    distinct, learnt = tallies[WORDS][-2:]

    def ask_contexts(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(own.itertuples(index=False))
        s = Slice(row)
        share = word_shares(answered(answers, WORDS, s.word, parts)[0][0], tallies[WORDS])
        total, mine = answered(answers, PAIRS, s.pair_keys(), parts)
        total = total[0, mine]
        before, now = s.pair_before[mine], s.pair_now[mine]
        sums = [np.bincount(before, v, len(s.word)) for v in (total, discounted(total, pair_kept), share[now])]
        return ask(row.slice, CONTEXTS, s.word, np.stack(sums, 1), parts)

    by_slice = lambda rows: rows.groupBy("slice")
    asked = by_slice(slices).cogroup(by_slice(counts)).applyInPandas(ask_contexts, ASKED)
    contexts = kept("contexts", asked.groupBy("kind", "part").applyInPandas(answer, ANSWERED))

    def score(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(own.itertuples(index=False))
        s = Slice(row)
        count = answered(answers, WORDS, s.word, parts)[0][0]
        share = word_shares(count, tallies[WORDS])
        total = answered(answers, PAIRS, s.pair_keys(), parts)[0][0]
        whole, backoff = answered(answers, CONTEXTS, s.word, parts)[0]
        pair = np.where(total > 0, discounted(total, pair_kept) / whole[s.pair_before], backoff[s.pair_before] * share[s.pair_now])
        base = np.log10((count + 0.1) / (learnt + 0.1 * (distinct + 1)))
        docs_here = len(row.size)
        per_doc = lambda v: np.bincount(s.doc, v, docs_here)
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_id], "Int64"),
                "held_out": row.held_out,
                "n_tokens": np.bincount(s.doc, minlength=docs_here),
                "n_known": per_doc(count[s.now] > 0).astype(np.int64),
                "train_tokens": int(learnt),
                "base_score": per_doc(base[s.now]),
                "score": per_doc(np.log10(pair)[s.pair]),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_slice(slices).cogroup(by_slice(counts.unionByName(contexts))).applyInPandas(score, schema)
