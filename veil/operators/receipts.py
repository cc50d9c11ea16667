"""Receipts that show a later change, removal or reordering of ledger entries.

Each entry has a digest of what was asked and answered, and a receipt over the digests of the
entry before it in its session and its own. Whoever holds the receipts can check a copy of
the ledger without the data that was asked about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.operators.ledger import dedupe_entries
from veil.operators.windows import previous_row

#: What the first entry of a session follows.
NO_ENTRY = "0" * 64


def microseconds(at: Column) -> Column:
    """Whole microseconds from 1970 to a time without zone, whatever the session's time zone."""
    seconds = F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")


def receipts(ledger: DataFrame) -> DataFrame:
    """``content_hash`` and ``receipt`` of every entry; repeated appends and the order of storage change nothing."""
    number = lambda name: F.col(name).cast("string")
    texts = [number("entry_id"), number("session_id"), number("seq"), microseconds(F.col("at")).cast("string"), *map(F.col, ("tool", "verdict", "args", "returned"))]
    content = F.sha2(F.concat_ws("\n", *[F.coalesce(t, F.lit("")) for t in texts]), 256)
    hashed = dedupe_entries(ledger).select("entry_id", "session_id", "seq", content.alias("content_hash"))
    linked = previous_row(hashed, ["session_id"], "seq", ["content_hash"], tiebreak="entry_id")
    receipt = F.sha2(F.concat(F.coalesce("prev_content_hash", F.lit(NO_ENTRY)), "content_hash"), 256)
    return linked.select("entry_id", "session_id", "seq", "content_hash", receipt.alias("receipt"))


def altered_entries(ledger: DataFrame, issued: DataFrame) -> DataFrame:
    """Entries of which a ledger and the receipts issued for it disagree: ``entry_id`` and ``finding``.

    An entry is ``changed`` or ``missing``, was ``added`` without a receipt, or is itself as it was
    but ``follows another entry`` than before.
    """
    now = receipts(ledger).select("entry_id", F.col("content_hash").alias("now"), F.col("receipt").alias("receipt_now"))
    both = issued.select("entry_id", "content_hash", "receipt").join(now, "entry_id", "full_outer")
    finding = (
        F.when(F.col("now").isNull(), "missing")
        .when(F.col("content_hash").isNull(), "added")
        .when(F.col("content_hash") != F.col("now"), "changed")
        .when(F.col("receipt") != F.col("receipt_now"), "follows another entry")
    )
    return both.select("entry_id", finding.alias("finding")).where("finding is not null")
