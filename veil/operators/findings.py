"""What callers learnt from the ledger's answers, and where refusals left them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions import requests as R
from veil.operators.ledger import dedupe_entries
from veil.operators.windows import running_total


def gap_trend(ledger: DataFrame, asked: Mapping[str, str], within: str) -> DataFrame:
    """Mean released percent gap per month of call time and value of ``within``, from comparisons with the arguments ``asked``."""
    entries = dedupe_entries(ledger.where("verdict = 'released' and tool = 'compare_groups'")).withColumn("v", R.parse_args(F.col("args")))
    for name, value in asked.items():
        entries = entries.where(R.field(F.col("v"), name) == value)
    cut = F.locate("\n\n", F.col("returned"))
    answer = F.try_parse_json(F.when(cut > 0, F.substr("returned", cut + 2, F.length("returned"))))
    rows = entries.select("session_id", F.trunc("at", "month").alias("month"), F.explode(F.try_variant_get(answer, "$", "array<variant>")).alias("row"))
    gap = F.try_variant_get("row", "$.gap_pct", "variant")
    found = rows.where(R.value_kind(F.schema_of_variant(gap)) == "number").select("session_id", "month", R.field(F.col("row"), within).alias(within), gap.cast("double").alias("gap"))
    return found.groupBy("month", within).agg(F.count(F.lit(1)).alias("findings"), F.count_distinct("session_id").alias("sessions"), F.avg("gap").alias("mean_gap_pct"))


def after_refusals(ledger: DataFrame) -> DataFrame:
    """Per tool and refusal: how many there were, how many got an answer from the same tool later, after how many calls, and how many ended the session.

    The answers of a session and tool are numbered, so the next one after a refusal is found by its
    number, and refusals between the same two answers are added up before they are joined with it.
    """
    entries = dedupe_entries(ledger).select("entry_id", "session_id", "seq", "tool", "verdict", "detail")
    ends = entries.groupBy("session_id").agg(F.max(F.struct("seq", "entry_id"))["entry_id"].alias("entry_id")).select("entry_id", F.lit(1).alias("ends"))
    marked = entries.join(ends, "entry_id", "left").withColumns({"one": F.lit(1), "answer": (F.col("verdict") == "released").cast("int"), "line": F.to_json(F.struct("session_id", "tool"))})
    placed = running_total(marked, "session_id", "seq", "one", "place", tiebreak="entry_id")
    placed = running_total(placed, "line", "seq", "answer", "answers", tiebreak="entry_id")
    refused = placed.where("verdict = 'blocked'").groupBy("line", "tool", "detail", (F.col("answers") + 1).alias("answers"))
    refused = refused.agg(F.count(F.lit(1)).alias("n"), F.sum("place").alias("places"), F.count("ends").alias("ends"))
    answers = placed.where("answer = 1").select("line", "answers", F.col("place").alias("at"))
    met = refused.join(answers, ["line", "answers"], "left").withColumns({"met": F.when(F.col("at").isNotNull(), F.col("n")), "calls": F.col("at") * F.col("n") - F.col("places")})
    return met.groupBy("tool", "detail").agg(
        F.sum("n").alias("refusals"), F.coalesce(F.sum("met"), F.lit(0)).alias("answered"), F.try_divide(F.sum("calls"), F.sum("met")).cast("double").alias("mean_calls"), F.sum("ends").alias("given_up")
    )
