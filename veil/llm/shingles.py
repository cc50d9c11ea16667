"""Word shingles of a text as sorted arrays of hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, with A-Z in lower case; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One hash of two; the order matters."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + y
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of every ``width`` words in a row, sorted; a shorter text is one shingle, an empty one has none."""
    words = hashes_of(words_of(text))
    if not len(words):
        return words.view(np.int64)
    size = min(width, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs, words[k : len(words) - size + 1 + k])
    return np.unique(runs.view(np.int64))
