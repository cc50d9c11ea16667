"""One caller's questions about a dataset, each checked, answered or refused, and recorded.

The ledger is a lasting table of all sessions. A call is written to it before its answer is
handed out, refusals included, so nothing is released that the ledger does not know. A
session that was closed can be resumed by its id and goes on with the budget it had left.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arguments import REQUIRED, missing_arguments
from veil.operators.dataset import Dataset
from veil.operators.guard import BUDGET_CELLS, GuardedResult, PolicyError
from veil.operators.ledger import session_totals
from veil.session import path_exists

LEDGER_SCHEMA = (
    "entry_id bigint, session_id bigint, seq bigint, at timestamp_ntz, received_at timestamp_ntz, tool string, verdict string, detail string, "
    "cells_released int, bytes_released int, groups_suppressed int, args string, returned string"
)
NOTE_SCHEMA = "session_id bigint, dataset_name string, started_at timestamp_ntz, bytes_ingested bigint, rows_ingested bigint"
#: Totals of a session that policy_report hands out.
TOTALS = ("calls", "calls_blocked", "groups_suppressed", "cells_released", "bytes_released")


@dataclass(frozen=True)
class Answer:
    """What a caller gets back: the text, and how much of the result it holds."""

    seq: int
    tool: str
    verdict: str
    text: str
    groups_found: int = 0
    rows_returned: int = 0
    groups_suppressed: int = 0
    cells_released: int = 0


def new_id() -> int:
    """An id that no other session or entry has."""
    return uuid.uuid4().int >> 65


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def read_entries(spark: SparkSession, home: str) -> DataFrame:
    """All recorded calls of all sessions below ``home``; none if nothing was recorded yet."""
    path = f"{home}/ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER_SCHEMA)


def note_ingest(spark: SparkSession, home: str, session_id: int, name: str, size: int, rows: int) -> None:
    """Record which dataset a session loaded, with its bytes and rows."""
    note = [(session_id, name, _now(), size, rows)]
    spark.createDataFrame(note, NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{home}/sessions")


class AnalystSession:
    """A recorded session over one dataset; use one object at a time for a session.

    A new session starts with the full budget. Loading another dataset starts another session.
    """

    def __init__(self, dataset: Dataset, home: str, session_id: int | None = None, budget: int = BUDGET_CELLS):
        self.dataset, self.home, self.budget = dataset, home, budget
        self.spark = dataset.df.sparkSession
        self.session_id = new_id() if session_id is None else session_id
        self.totals = dict.fromkeys(TOTALS, 0)
        self.seq = 0
        if session_id is None:
            note_ingest(self.spark, home, self.session_id, dataset.name, dataset.byte_size, dataset.row_count)
        else:
            self._resume()

    def _resume(self) -> None:
        earlier = read_entries(self.spark, self.home).where(F.col("session_id") == self.session_id)
        last = earlier.agg(F.max("seq")).first()[0]
        if last is not None:
            self.seq = last
            self.totals = session_totals(earlier).select(*TOTALS).first().asDict()

    def ask(self, tool: str, **arguments: object) -> Answer:
        """Answer one call, or refuse it with the reason and what to ask instead."""
        self.seq += 1
        try:
            answer, size = self._answer(tool, arguments)
        except PolicyError as refusal:
            answer, size = Answer(self.seq, tool, "blocked", f"{refusal.message}\n{refusal.remedy}"), 0
        except PySparkException as error:
            reason = error.getCondition() or type(error).__name__
            answer, size = Answer(self.seq, tool, "blocked", f"The question could not be computed ({reason}).\nCheck the arguments against describe_dataset."), 0
        self._record(answer, size, arguments)
        return answer

    def _answer(self, tool: str, arguments: dict[str, object]) -> tuple[Answer, int]:
        if tool not in REQUIRED or tool not in (*self._questions(), "describe_dataset", "policy_report"):
            raise PolicyError(f'No tool is named "{tool}".', f"Tools: {', '.join((*self._questions(), 'describe_dataset', 'policy_report'))}.")
        if missing := missing_arguments(tool, arguments):
            names = " and ".join(f'"{name}"' for name in missing)
            raise PolicyError(f"{tool} was asked without {names}.", f"Call {tool} again with {names}.")
        if tool in ("describe_dataset", "policy_report"):
            facts = self.dataset.describe() if tool == "describe_dataset" else self.report()
            return self._released(tool, "Facts about the table." if tool == "describe_dataset" else "Totals of the calls before this one.", facts, len(facts))
        spent = self.totals["cells_released"]
        if spent >= self.budget:
            raise PolicyError(
                f"This session has been given {spent} values, and its budget is {self.budget}.", "policy_report still answers; further questions need a new session."
            )
        try:
            result = self._questions()[tool](**arguments)
        except TypeError as error:
            raise PolicyError(f"{tool} does not take these arguments: {', '.join(arguments)}.", "Leave out what describe_dataset and the tool's description do not name.") from error
        rows, suppressed = result.collect()
        payload = [row.asDict() for row in rows]
        found = len(rows) if result.found is None else result.found
        cells = len(rows) * len(result.rows.columns)
        return self._released(tool, result.note(len(rows)), payload, cells, groups_found=found, rows_returned=len(rows), groups_suppressed=suppressed)

    def _questions(self) -> dict[str, Callable[..., GuardedResult]]:
        d = self.dataset
        return {"aggregate": d.aggregate, "list_group_values": d.group_values, "distribution": d.distribution, "correlate": d.correlate, "compare_groups": d.compare_groups}

    def _released(self, tool: str, summary: str, payload: object, cells: int, **counts: int) -> tuple[Answer, int]:
        text = f"{summary}\n\n{json.dumps(payload, indent=2, ensure_ascii=False, default=str)}"
        compact = json.dumps(payload, separators=(",", ":"), ensure_ascii=False, default=str)
        return Answer(self.seq, tool, "released", text, cells_released=cells, **counts), len(compact.encode())

    def report(self) -> dict[str, int | None]:
        """Totals of all calls so far, what is left of the budget, and how many bytes were read for each one released."""
        sent, read = self.totals["bytes_released"], self.dataset.byte_size
        return self.totals | {"budget_remaining": self.budget - self.totals["cells_released"], "bytes_ingested": read, "disclosure_ratio": round(read / sent) if sent else None}

    def _record(self, answer: Answer, size: int, arguments: dict[str, object]) -> None:
        at = _now()
        entry = (
            new_id(), self.session_id, answer.seq, at, at, answer.tool, answer.verdict, answer.text.partition("\n")[0], answer.cells_released, size,
            answer.groups_suppressed, json.dumps(arguments, separators=(",", ":"), ensure_ascii=False, default=str), answer.text,
        )
        self.spark.createDataFrame([entry], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.home}/ledger")
        for name, more in zip(TOTALS, (1, answer.verdict == "blocked", answer.groups_suppressed, answer.cells_released, size)):
            self.totals[name] += more
