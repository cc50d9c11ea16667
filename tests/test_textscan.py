"""Released-text scans against independent Python scans of the same texts."""

import ahocorasick
import duckdb
import pytest
import regex

from veil.functions.jsontext import compact_bytes, count_cells, payload_of

WORDCH = regex.compile(r"[\p{L}\p{N}]")


def _ledger(folder):
    return duckdb.connect().execute(f"SELECT DISTINCT entry_id, session_id, returned, verdict, cells_released, bytes_released FROM '{folder}/disclosure_ledger.parquet'").fetchall()


EMAIL = regex.compile(r"[\p{L}\p{N}._%+\-]+@(?:[\p{L}\p{N}\-]+\.)+\p{L}{2,}")
EID = regex.compile(r"(?<![\p{L}\p{N}])E[0-9]{6,}(?![\p{L}\p{N}])")


def test_payload_rules():
    # made-up released texts for the test
    assert count_cells(payload_of('x: 2 row(s).\n\n[\n  {"a": 1, "b": null},\n  {"a": 2}\n]')) == 3
    assert compact_bytes(payload_of('s\n\n{"k": "é", "n": [1, 2]}\n\ntrailing')) == len('{"k":"é","n":[1,2]}'.encode())
    assert payload_of("no blank line") is None
    assert count_cells(payload_of("s\n\nnull")) == 0 and compact_bytes(payload_of("s\n\nnull")) == 0
    assert count_cells(payload_of("s\n\n[1, {\"a\": 1}]")) == 2
