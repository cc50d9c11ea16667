"""Find credentials in texts: fixed patterns, and values too costly to guess.

The cost of guessing a value is the cheapest way to build it from common words,
dates, repeated characters, keyboard runs and brute-force characters. A value that
stands where a credential is expected counts as a secret when that cost is high;
``password: changeme`` is cheap, ``password: v9$kTz!2qR`` is not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Credentials with a fixed shape: kind, pattern, the group that is measured and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
HEX_RUN = re.compile(r"[0-9a-f]{32}")

#: Names before a value that is meant to be secret, and the value up to its quote or the next blank.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)["']?[ \t]*[:=][ \t]*"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
    re.ASCII | re.IGNORECASE,
)
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

#: Common parts of chosen passwords, the most common first.
WORDS = (
    "password pass admin user login welcome qwerty letmein monkey dragon master secret token test guest root default "
    "example changeme change me your my the key api love hello sunshine princess football baseball shadow superman "
    "batman summer winter spring autumn monday friday january december access server database system company office "
    "private public temp demo sample placeholder none null true false here insert value string xxx abc"
).split()
RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST = max(map(len, WORDS))
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
KEY_STEPS = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LEET = str.maketrans("@4301!$57", "aaeoilsst"[:9])


def guess_cost(value: str) -> float:
    """Log10 of the guesses that the cheapest split of ``value`` into known parts needs; 0 for an empty value."""
    low = value.lower() if len(value.lower()) == len(value) else value
    plain = low.translate(LEET)
    best = [0.0] + [math.inf] * len(value)
    dates: dict[int, list[int]] = {}
    for start in range(len(value)):
        if value[start].isdigit():
            for size in (4, 6, 7, 8, 10):
                if DATE.fullmatch(value, start, min(start + size, len(value))):
                    dates.setdefault(min(start + size, len(value)), []).append(start)
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        pool = 10 if c.isdigit() else 26 if c.isalpha() else 33
        cost = best[end - 1] + math.log10(pool)
        if end > 1:
            if value[end - 2] != c:
                repeat = end - 1
            if (low[end - 2], low[end - 1]) not in KEY_STEPS:
                walk = end - 1
        if end - repeat >= 3:
            cost = min(cost, best[repeat] + math.log10(pool * (end - repeat)))
        if end - walk >= 3:
            cost = min(cost, best[walk] + math.log10(2 * len(KEY_ROWS) * 10 * (end - walk)))
        for start in range(max(0, end - LONGEST), end - 1):
            rank = RANKS.get(low[start:end]) or 4 * RANKS.get(plain[start:end], 0)
            if rank:
                cost = min(cost, best[start] + math.log10(rank * (1 if value[start:end].islower() else 4) + 1))
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + math.log10(365 * 120))
        best[end] = cost
    return best[-1]


def find_secrets(text: str | None, least_cost: float) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]], float]:
    """Pattern spans, further spans found by guess cost, and the highest guess cost seen, in one whole text."""
    text = text or ""
    low = text.lower()
    hinted = any(h in low for h in HINTS)
    base: list[tuple[int, int, str]] = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not hinted or kind == "access" and "AKIA" not in text or kind == "hex" and not HEX_RUN.search(text):
            continue
        base += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    more, highest = [], 0.0
    for m in CONTEXT.finditer(text) if hinted else ():
        start, end = m.span(m.lastindex)
        cost = guess_cost(text[start:end])
        highest = max(highest, cost)
        if cost >= least_cost and not any(s < end and start < e for s, e, _ in base):
            more.append((start, end, "guess"))
    return base, more, highest


def scan_secrets(docs: DataFrame, least_cost: float = 10.0) -> DataFrame:
    """Scan the whole ``text`` of every row of ``docs``; a null text is an empty one.

    Returns per row ``doc_id``, ``base`` and ``found``: arrays of (start, end, kind) in
    code points with an exclusive end, ordered by start and kind. ``base`` holds spans of
    fixed patterns, ``found`` those and the values that need 10^``least_cost`` guesses or
    more. ``top_cost`` is the highest guess cost of a value in credential context.
    Repeated rows are scanned and returned each; no rows give no rows.
    """
    order = {kind: i for i, (kind, *_) in enumerate(PATTERNS)} | {"guess": len(PATTERNS)}

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [find_secrets(t, least_cost) for t in frame["text"]]
            ordered = [[sorted(spans, key=lambda s: (s[0], order[s[2]])) for spans in (base, base + more)] for base, more, _ in found]
            as_rows = lambda spans: [{"start": s, "end": e, "kind": k} for s, e, k in spans]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].astype("Int64"),
                    "base": [as_rows(b) for b, _ in ordered],
                    "found": [as_rows(a) for _, a in ordered],
                    "top_cost": [cost for *_, cost in found],
                }
            )

    spans = "array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, f"doc_id long, base {spans}, found {spans}, top_cost double")
