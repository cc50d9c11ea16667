"""Backoff scores against a model kept in plain dictionaries, over sentences made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from veil.llm import backoff
from veil.llm.backoff import discounts, score_backoff


def tokens(text):
    return ["<s>", *(text or "").lower().split(), "</s>"]


def kept_of(counts):
    tally = [sum(c == r for c in counts.values()) for r in range(1, backoff.TRUSTED + 2)]
    kept = discounts(np.array([*tally, len(counts), sum(counts.values())], float))
    return lambda c: c * kept[c - 1] if c <= backoff.TRUSTED else c


def model(texts):
    """Probability of a word after another, and the vocabulary."""
    words, pairs = Counter(), Counter()
    for t in texts:
        seen = tokens(t)
        words.update(seen[1:])
        pairs.update(zip(seen, seen[1:]))
    keep_word, keep_pair, n = kept_of(words), kept_of(pairs), sum(words.values())
    lost = n - sum(keep_word(c) for c in words.values())
    lost = lost if lost > 1e-9 else 0
    whole, free = (n, lost) if lost else (n + 1, 1)
    single = lambda w: (keep_word(words[w]) if w in words else free) / whole
    after = defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = c

    def chance(a, b):
        if a not in after:
            return single(b)
        seen, left = sum(after[a].values()), sum(map(keep_pair, after[a].values()))
        total = seen if seen - left > 1e-9 * seen else seen + 1
        if b in after[a]:
            return keep_pair(after[a][b]) / total
        return (1 - left / total) / (1 - sum(map(single, after[a]))) * single(b)

    return chance, [*words, "never seen"]


@pytest.mark.parametrize("slice_size", [50, 1_000_000])
def test_scores_and_sums(spark, slice_size):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 12 : i * 12 + rng.randint(1, 12)]), i % 9 == 0) for i in range(300)] + [(900, None, True), (901, "", False), (902, "new words only", True), (902, "new words only", True)]
    chance, vocabulary = model([t for _, t, held in rows if not held])
    for context in ["<s>", "w1", "w2", "w7", "never seen"]:
        assert math.isclose(sum(chance(context, w) for w in vocabulary), 1, rel_tol=1e-9)
    got = score_backoff(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3), slice_size).collect()
    want = {i: sum(math.log10(chance(a, b)) for a, b in zip(tokens(t), tokens(t)[1:])) for i, t, _ in rows}
    assert len(got) == len(rows) and all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-9) for r in got)
