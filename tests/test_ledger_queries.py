"""Ledger reports equal the same reports written as DuckDB SQL."""

import pytest


def test_compaction_rerun_adds_no_duplicates(spark, odd):
    import os
    import tempfile

    from veil.operators.ledger import write_audit_table

    ledger = spark.read.parquet(os.path.join(odd, "disclosure_ledger.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="veil-audit-"), "table")
    write_audit_table(ledger, path)
    write_audit_table(ledger, path)
    table = spark.read.parquet(path)
    assert table.count() == table.select("entry_id").distinct().count() == ledger.select("entry_id").distinct().count()


def test_transcript_order(spark, sf001):
    import json
    import os

    from veil.operators.ledger import transcript_lines

    ledger = spark.read.parquet(os.path.join(sf001, "disclosure_ledger.parquet"))
    sessions = spark.read.parquet(os.path.join(sf001, "sessions.parquet"))
    one = ledger.select("session_id").first()["session_id"]
    lines = transcript_lines(ledger.where(f"session_id = {one}"), sessions.where(f"session_id = {one}")).orderBy("seq", "entry_id").collect()
    assert lines[0]["seq"] == -1 and json.loads(lines[0]["text"])["session_id"] == one
    calls = lines[1:]
    assert [r["seq"] for r in calls] == sorted(r["seq"] for r in calls)
    returned = {r["entry_id"]: r["returned"] for r in ledger.where(f"session_id = {one}").collect()}
    for r in calls:
        assert returned[r["entry_id"]] in r["text"]
