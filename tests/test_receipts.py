"""Receipts equal SQL and reveal tampering; the ledger entries are invented for the test."""

import pytest
from pyspark.sql import functions as F
from veil.operators.receipts import altered_entries, receipts


def entries(spark):
    rows = spark.range(12).selectExpr("id as entry_id", "id % 2 as session_id", "id div 2 * 100000 as seq", "timestamp_ntz'2026-03-01 10:00:00.000001' as at", "'aggregate' as tool")
    return rows.selectExpr("*", "'released' as verdict", "'{}' as args", "concat('answer ', entry_id) as returned")


def test_tampering_shows(spark):
    ledger_now = entries(spark)
    issued = receipts(ledger_now)
    find = lambda changed: {r.entry_id: r.finding for r in altered_entries(changed, issued).collect()}
    assert find(ledger_now.union(ledger_now).repartition(5)) == {}
    assert find(ledger_now.withColumn("returned", F.when(F.col("entry_id") == 4, "other").otherwise(F.col("returned")))) == {4: "changed", 6: "follows another entry"}
    assert find(ledger_now.where("entry_id <> 5")) == {5: "missing", 7: "follows another entry"}
    assert find(ledger_now.where("entry_id <> 11")) == {11: "missing"}
    assert find(ledger_now.union(ledger_now.where("entry_id = 3").withColumn("entry_id", F.lit(40).cast("long")))) == {40: "added", 5: "follows another entry"}


def test_receipts_do_not_depend_on_the_time_zone(spark):
    here = receipts(entries(spark)).orderBy("entry_id").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert receipts(entries(spark)).orderBy("entry_id").collect() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
