"""JSON helpers for released texts (Arrow-batched pandas UDFs).

A released text is a one-line summary, a blank line, then the JSON payload.
Recounting what it released needs a schema-free JSON reader, which Spark's
typed ``from_json`` is not; Python's ``json`` module does this small per-text
step inside the tasks.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.functions.textparse import object_fields

PAYLOAD_SCHEMA = T.StructType([T.StructField("cells", T.LongType()), T.StructField("bytes", T.LongType())])
_DECODER = json.JSONDecoder()


def payload_of(text):
    """The JSON value after the first blank line (trailing text ignored), or None."""
    if text is None:
        return None
    cut = text.find("\n\n")
    if cut < 0:
        return None
    rest = text[cut + 2 :]
    start = len(rest) - len(rest.lstrip())
    try:
        value, _ = _DECODER.raw_decode(rest, start)
    except ValueError:
        return None
    return value


def count_cells(value) -> int:
    if value is None:
        return 0
    if isinstance(value, list):
        return sum(len(v) if isinstance(v, dict) else 1 for v in value)
    if isinstance(value, dict):
        return len(value)
    return 1


def compact_bytes(value) -> int:
    if value is None:
        return 0
    return len(json.dumps(value, separators=(",", ":"), ensure_ascii=False).encode("utf-8"))


@F.pandas_udf(PAYLOAD_SCHEMA)
def recount_payload(texts: pd.Series) -> pd.DataFrame:
    """Cells and compact UTF-8 bytes of the payload of each released text."""
    cells, sizes = [], []
    for t in texts:
        v = payload_of(t)
        cells.append(count_cells(v))
        sizes.append(compact_bytes(v))
    return pd.DataFrame({"cells": cells, "bytes": sizes})


@F.pandas_udf(T.StringType())
def indent_json(compact: pd.Series) -> pd.Series:
    """Re-indent compact JSON with two spaces per level, non-ASCII kept."""
    return pd.Series(
        [None if c is None else json.dumps(json.loads(c), indent=2, ensure_ascii=False) for c in compact], dtype=object
    )


#: Rows of a released answer: the place of each in its list, from 1, and its fields as text.
ROWS_TYPE = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("fields", T.MapType(T.StringType(), T.StringType()))]))
_GAP = re.compile(r"[ \t\r\n,]*")


def listed_objects(text: str, start: int) -> list[tuple[int, dict[str, str | None]]]:
    """Place and fields of each object in the JSON list that begins at ``start``; nothing if there is no list."""
    try:
        value, end = _DECODER.raw_decode(text, start)
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    at, found = _GAP.match(text, start + 1).end(), []
    for place in range(1, len(value) + 1):
        item, end = _DECODER.raw_decode(text, at)
        if isinstance(item, dict):
            found.append((place, object_fields(text[at:end])))
        at = _GAP.match(text, end).end()
    return found


@F.pandas_udf(ROWS_TYPE)
def rows_after_summary(texts: pd.Series) -> pd.Series:
    """Rows in the list after the first blank line of each text."""
    found = []
    for text in texts:
        cut = text.find("\n\n") if text is not None else -1
        start = len(text) - len(text[cut + 2 :].lstrip()) if cut >= 0 else 0
        found.append([{"place": p, "fields": f} for p, f in listed_objects(text, start)] if cut >= 0 else [])
    return pd.Series(found, dtype=object)


@F.pandas_udf(ROWS_TYPE)
def rows_of_list(texts: pd.Series) -> pd.Series:
    """Rows in each text that is a JSON list; null texts have none."""
    return pd.Series([[{"place": p, "fields": f} for p, f in listed_objects(t, _GAP.match(t).end())] if t else [] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def field_text(texts: pd.Series, names: pd.Series) -> pd.Series:
    """The named field of each text, which must be a JSON object, as it is written there."""
    return pd.Series([object_fields(t).get(n) for t, n in zip(texts, names)], dtype=object)
