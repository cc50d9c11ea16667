"""The disclosure ledger as an append-only audit table, and the reports over it.

Each guarded call appends one entry (session, call order ``seq``, tool,
verdict, cells and bytes released, groups suppressed, the arguments and the
exact text returned). Appends are at-least-once, so an entry can be stored
more than once; every report first keeps one row per ``entry_id`` (repeats are
identical). Call order is ``seq``: ``at`` and ``received_at`` can be late or
skewed.

Per-session sums are aggregated before they meet the sessions table, so a
session that makes a large share of all calls is reduced map-side rather than
joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.operators.guard import BUDGET_CELLS
from veil.operators.windows import running_total


def dedupe_entries(ledger: DataFrame) -> DataFrame:
    """One row per entry_id; repeated appends are identical, so any copy will do."""
    return ledger.dropDuplicates(["entry_id"])


def spread_entries(ledger: DataFrame) -> DataFrame:
    """Deduplicated entries over a fixed number of partitions (the session's shuffle width).

    Text scans are CPU-heavy per row; adaptive coalescing would fold a small
    but text-heavy ledger into one task. An explicit hash repartition on
    entry_id is kept as is, and it already clusters the rows for the dedupe.
    """
    width = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ledger.repartition(width, "entry_id").dropDuplicates(["entry_id"])


def burn_down(ledger: DataFrame, budget: int = BUDGET_CELLS) -> DataFrame:
    """Cells released so far per session in call order and the budget left before each call."""
    entries = dedupe_entries(ledger).select("entry_id", "session_id", "seq", "cells_released")
    ran = running_total(entries, "session_id", "seq", "cells_released", "cells_cumulative", tiebreak="entry_id")
    return ran.select(
        "entry_id",
        "session_id",
        "seq",
        "cells_released",
        "cells_cumulative",
        (F.lit(budget) - (F.col("cells_cumulative") - F.col("cells_released"))).cast("bigint").alias("remaining_before"),
    )


def overruns(ledger: DataFrame, budget: int = BUDGET_CELLS) -> DataFrame:
    """Calls that released values although the session's budget was already spent."""
    return (
        burn_down(ledger, budget)
        .where((F.col("cells_released") > 0) & (F.col("remaining_before") <= 0))
        .select("entry_id", "session_id", "seq", "remaining_before", "cells_released")
    )


def session_totals(ledger: DataFrame) -> DataFrame:
    """Per-session sums over deduplicated entries."""
    return (
        dedupe_entries(ledger)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("bytes_released").cast("bigint").alias("bytes_released"),
            F.sum("cells_released").cast("bigint").alias("cells_released"),
            F.count_if(F.col("verdict") == "blocked").alias("calls_blocked"),
            F.sum("groups_suppressed").cast("bigint").alias("groups_suppressed"),
        )
    )


def policy_report(ledger: DataFrame, sessions: DataFrame, budget: int = BUDGET_CELLS) -> DataFrame:
    """Per-session disclosure report for every session in either table."""
    totals = session_totals(ledger)
    ingested = sessions.select("session_id", "bytes_ingested").dropDuplicates(["session_id"])
    joined = totals.join(ingested, "session_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    bytes_out = F.coalesce(F.col("bytes_released"), zero)
    cells_out = F.coalesce(F.col("cells_released"), zero)
    ratio = F.when(bytes_out > 0, F.round(F.col("bytes_ingested") / bytes_out, 0))
    return joined.select(
        "session_id",
        F.coalesce(F.col("calls"), zero).alias("calls"),
        bytes_out.alias("bytes_released"),
        cells_out.alias("cells_released"),
        F.coalesce(F.col("calls_blocked"), zero).alias("calls_blocked"),
        F.coalesce(F.col("groups_suppressed"), zero).alias("groups_suppressed"),
        (F.lit(budget) - cells_out).cast("bigint").alias("budget_remaining"),
        F.col("bytes_ingested").cast("bigint").alias("bytes_ingested"),
        ratio.cast("bigint").alias("disclosure_ratio"),
        zero.alias("raw_rows_released"),
    )


def blocked_by_reason(ledger: DataFrame) -> DataFrame:
    """Refused calls per tool and refusal text."""
    return (
        dedupe_entries(ledger)
        .where(F.col("verdict") == "blocked")
        .groupBy("tool", "detail")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("session_id").alias("sessions"))
    )


def agent_summary(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Calls, released cells and refusals per caller across its sessions."""
    totals = session_totals(ledger)
    agents = sessions.select("session_id", "agent").dropDuplicates(["session_id"])
    return (
        totals.join(agents, "session_id", "left")
        .groupBy("agent")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("calls").cast("bigint").alias("calls"),
            F.sum("cells_released").cast("bigint").alias("cells_released"),
            F.sum("calls_blocked").cast("bigint").alias("calls_blocked"),
        )
    )


def spent_sessions(ledger: DataFrame, budget: int = BUDGET_CELLS) -> DataFrame:
    return (
        session_totals(ledger)
        .where(F.col("cells_released") >= budget)
        .select("session_id", F.col("cells_released").alias("cells_spent"))
    )


def budget_gate(requests: DataFrame, ledger: DataFrame, budget: int = BUDGET_CELLS) -> DataFrame:
    """Pending requests refused up front because their session's budget is spent."""
    pending = requests.select("request_id", "session_id").dropDuplicates(["request_id"])
    return pending.join(spent_sessions(ledger, budget), "session_id", "inner").select(
        "request_id", "session_id", "cells_spent"
    )


def write_audit_table(ledger: DataFrame, path: str) -> None:
    """Deduplicated ledger, partitioned by session and sorted by call order within files.

    The write replaces the partitions it produces, so a further run on the same
    table adds no duplicates. A session with very many calls spans several tasks and files.
    """
    (
        dedupe_entries(ledger)
        .repartitionByRange("session_id", "seq", "entry_id")
        .sortWithinPartitions("session_id", "seq", "entry_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("session_id")
        .parquet(path)
    )


def transcript_lines(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Transcript records: the session's totals as JSON, then each call in order with its text verbatim.

    Columns: session_id, seq (-1 for the header), entry_id, text.
    """
    about = sessions.select("session_id", "agent", "dataset_name", "started_at").dropDuplicates(["session_id"])
    totals = policy_report(ledger, sessions).join(about, "session_id", "left")
    before_calls = F.lit(-1).cast("bigint")
    header = totals.select("session_id", before_calls.alias("seq"), before_calls.alias("entry_id"), F.to_json(F.struct("*")).alias("text"))
    title = F.concat_ws(" ", F.lit("== call"), "seq", "tool", "verdict", F.col("at").cast("string"))
    call = F.concat_ws("\n", title, "args", F.lit("-- answer"), "returned")
    return header.unionByName(dedupe_entries(ledger).select("session_id", "seq", "entry_id", call.alias("text")))


def write_transcripts(ledger: DataFrame, sessions: DataFrame, path: str) -> None:
    """One folder per session; its part files, read in name order, are the transcript.

    Range partitioning on (session_id, seq) lets a session with very many calls
    span several tasks and files while keeping the order across file names.
    """
    (
        transcript_lines(ledger, sessions)
        .repartitionByRange("session_id", "seq", "entry_id")
        .sortWithinPartitions("session_id", "seq", "entry_id")
        .select("session_id", "text")
        .write.mode("overwrite")
        .partitionBy("session_id")
        .text(path)
    )
