"""Repair conversations so that an optional system turn is followed by user and assistant turns in pairs.

Four states say where a conversation stands: nothing yet, after the system turn, after a
user turn, after an assistant turn. A turn can be kept, given the other role, or deleted, and empty turns can be
inserted; the cheapest way through all turns is wanted, and of several the one whose edits
come first in ASCII order. It is found by divide and conquer: costs from the front and
from the back meet in the middle, the best state there is fixed, and both halves are solved
on their own. That takes memory in proportion to the turns, not to turns times edits.

The same step joins tasks: a conversation that spreads over several tasks is first reduced
to the costs between states in each, then the states at the borders are chosen, and then
every task repairs its own part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.session import kept

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays although its text breaks off.
BROKEN_OFF = 3

#: States of a conversation, and which one a further user or assistant turn leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Initials of two turns that may follow each other.
LEGAL = ("su", "ua", "au")
#: Turns that are missing at the end.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
END_COSTS = [COSTS[INSERT] * MISSING[state] for state in range(4)]

BLANKS = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")

#: From a state: the states that can follow, each with the cost and what orders equal costs.
Step = dict[int, dict[int, tuple[int, object]]]


@cache
def turn_step(initial: str, fault: str | None) -> Step:
    """What one turn can lead to; equal costs are ordered by the letters of the edits."""
    step: Step = {}
    for state in range(4):
        found: list[tuple[int, int, str]] = []
        reached = state
        for inserted in range(3):
            before, cost = INSERT * inserted, COSTS[INSERT] * inserted
            found.append((reached, cost + COSTS[DELETE], before + DELETE))
            if fault not in ("blank", "duplicate"):
                stays = cost + (BROKEN_OFF if fault else 0)
                found.append((NEXT[reached], stays + COSTS[REROLE], before + REROLE))
                if initial == "s" and reached == START:
                    found.append((SYSTEM, stays, before + KEEP))
                if initial == ROLES[NEXT[reached]][0]:
                    found.append((NEXT[reached], stays, before + KEEP))
            reached = NEXT[reached]
        step[state] = {}
        for after, cost, letters in sorted(found, key=itemgetter(1, 2)):
            step[state].setdefault(after, (cost, letters))
    return step


def forward(steps: list[Step], low: int, high: int, state: int) -> dict[int, tuple[int, int]]:
    """For each state after ``steps[low:high]``: the least cost from ``state``, and the rank of its edits among the states."""
    reached = {state: (0, 0)}
    for step in steps[low:high]:
        best: dict[int, tuple[int, int, object]] = {}
        for before, (cost, rank) in reached.items():
            for after, (more, order) in step[before].items():
                way = (cost + more, rank, order)
                if after not in best or way < best[after]:
                    best[after] = way
        ranked = sorted(best, key=lambda s: best[s][1:])
        reached = {after: (best[after][0], rank) for rank, after in enumerate(ranked)}
    return reached


def backward(steps: list[Step], low: int, high: int, ends: list[float]) -> list[float]:
    """For each state before ``steps[low:high]``: the least cost to the end, given what each state after them costs."""
    for step in reversed(steps[low:high]):
        ends = [min(cost + ends[after] for after, (cost, _) in step[before].items()) if step.get(before) else inf for before in range(4)]
    return ends


def crossings(steps: list[Step], state: int, ends: list[float]) -> list[int]:
    """The state after every step of the cheapest way from ``state``; of equal ones, that whose edits come first."""
    found: list[int] = []

    def solve(low: int, high: int, state: int, ends: list[float]) -> None:
        if high - low == 1:
            ways = steps[low][state]
            found.append(min(ways, key=lambda s: (ways[s][0] + ends[s], ways[s][1])))
            return
        middle = (low + high) // 2
        front, back = forward(steps, low, middle, state), backward(steps, middle, high, ends)
        meet = min(front, key=lambda s: (front[s][0] + back[s], front[s][1]))
        solve(low, middle, state, [0 if s == meet else inf for s in range(4)])
        solve(middle, high, meet, ends)

    if steps:
        solve(0, len(steps), state, ends)
    return found


def edited(turns: list[dict], state: int, leave: int | None) -> tuple[int, str, list[dict[str, str]]]:
    """Cost, edits and repaired turns of a part of a conversation that starts in ``state`` and ends in ``leave``, or anywhere and complete if that is None."""
    steps = [turn_step(t["role"][:1], t["fault"]) for t in turns]
    ends = END_COSTS if leave is None else [0 if s == leave else inf for s in range(4)]
    cost, letters, repaired = 0, [], []
    for turn, step, after in zip(turns, steps, crossings(steps, state, ends)):
        more, edits = step[state][after]
        cost += more
        letters.append(edits)
        for edit in edits:
            if edit == DELETE:
                continue
            state = SYSTEM if edit == KEEP and after == SYSTEM else NEXT[state]
            repaired.append({"role": turn["role"] if edit == KEEP else ROLES[state], "text": "" if edit == INSERT else turn["text"]})
    if leave is None:
        letters.append(INSERT * MISSING[state])
        cost += END_COSTS[state]
        for _ in range(MISSING[state]):
            state = NEXT[state]
            repaired.append({"role": ROLES[state], "text": ""})
    return cost, "".join(letters), repaired


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    """The turns of each conversation in a task, with the first fault of each."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conversation, run in groupby(rows, itemgetter("conv_id")):
        turns, before = [], None
        for row in run:
            repeated = not row["first"] or before == (row["turn"], row["same"])
            before = (row["turn"], row["same"])
            row["fault"] = "blank" if not row["last_char"] else "duplicate" if repeated else None if row["last_char"] in ".!?" else "truncated"
            turns.append(row)
        yield conversation, turns


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 500)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns by conversation and turn, dealt over tasks by ranges and stored, with what tells their faults.

    ``first`` says that no earlier turn number has the same role and text; equal turns of one number are neighbours in one task.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("same", F.sha2(F.to_json(F.struct("role", "text")), 256))
    firsts = rows.groupBy(F.col("conv_id").alias("of"), F.col("same").alias("as")).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("at"))
    firsts = firsts.select("of", "as", F.col("at.turn").alias("at"), F.lit(True).alias("first"))
    found = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("as")) & F.col("turn").eqNullSafe(F.col("at"))
    marked = rows.join(firsts, found, "left").drop("of", "as", "at").withColumn("first", F.coalesce("first", F.lit(False)))
    marked = marked.withColumn("last_char", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)))
    keys = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(64)), F.col("same")]
    return kept(marked.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("task", F.spark_partition_id()))


def _borders(dealt: DataFrame) -> DataFrame:
    """For conversations that spread over tasks: the state in which each part starts, and ends unless it is the last one."""
    kind = dealt.schema["conv_id"].dataType.simpleString()
    spread = dealt.groupBy(F.col("conv_id").alias("of")).agg((F.min("task") < F.max("task")).alias("spread")).where("spread").select("of")
    parts = dealt.join(F.broadcast(spread), F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")

    def reduce_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, turns in _runs(batches):
            steps = [turn_step(t["role"][:1], t["fault"]) for t in turns]
            ways = [(before, after, *way) for before in range(4) for after, way in forward(steps, 0, len(steps), before).items()]
            names = ("before", "after", "cost", "rank")
            rows = [{"conv_id": conversation, "task": turns[0]["task"]} | dict(zip(names, way)) for way in ways]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", id_type(kind)), ("task", pa.int32()), *[(n, pa.int64()) for n in names]]))

    def choose(key: tuple, ways: pa.Table) -> pa.Table:
        parts: dict[int, Step] = {}
        for way in ways.to_pylist():
            parts.setdefault(way["task"], {}).setdefault(way["before"], {})[way["after"]] = (way["cost"], way["rank"])
        tasks = sorted(parts)
        ends = crossings([parts[t] for t in tasks], START, END_COSTS)
        ids = ways["conv_id"].slice(0, 1).to_pylist() * len(tasks)
        columns = [pa.array(ids, id_type(kind)), pa.array(tasks, pa.int32()), pa.array([START, *ends[:-1]], pa.int32()), pa.array([*ends[:-1], None], pa.int32())]
        return pa.table(columns, names=["of", "part", "enter", "leave"])

    ways = parts.mapInArrow(reduce_part, f"conv_id {kind}, task int, before long, after long, cost long, rank long")
    return ways.groupBy("conv_id").applyInArrow(choose, f"of {kind}, part int, enter int, leave int")


def id_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


def repair(turns: DataFrame) -> DataFrame:
    """Repair all conversations of ``turns``: ``conv_id`` (integer or text), ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns without a number come first, equal numbers are ordered by role and text, and a null
    role or text reads as one blank. Returns one row per conversation and ``part`` of it (one
    part unless the conversation spreads over tasks): ``turns``, the repaired roles and texts;
    ``edits``, one letter each; ``cost``; how many turns were ``blank``, ``duplicate`` or
    ``truncated``; ``illegal`` neighbours; and ``low``, ``high`` and ``numbers`` of the turn numbers.
    """
    dealt = _in_order(turns)
    kind = dealt.schema["conv_id"].dataType.simpleString()
    here = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("task") == F.col("part"))
    known = dealt.join(F.broadcast(_borders(dealt)), here, "left").drop("of", "part")
    counts = [*FAULTS, "illegal", "cost", "low", "high", "numbers"]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema(
        [("conv_id", id_type(kind)), ("part", pa.int32()), *[(n, pa.int64()) for n in counts], ("opens", pa.string()), ("closes", pa.string()), ("edits", pa.string()), ("turns", pa.list_(turn))]
    )

    def mend(conversation: object, run: list[dict]) -> dict:
        cost, edits, repaired = edited(run, run[0]["enter"] or START, run[0]["leave"])
        numbers = {t["turn"] for t in run} - {None}
        initials = [t["role"][:1] for t in run]
        return {
            "conv_id": conversation, "part": run[0]["task"], "cost": cost, "edits": edits, "turns": repaired,
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "opens": initials[0], "closes": initials[-1],
            "low": min(numbers, default=None), "high": max(numbers, default=None), "numbers": len(numbers),
        } | {fault: sum(t["fault"] == fault for t in run) for fault in FAULTS}

    def mend_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((mend(*run) for run in _runs(batches)), schema)

    longs = ", ".join(f"{n} long" for n in counts)
    return known.mapInArrow(mend_all, f"conv_id {kind}, part int, {longs}, opens string, closes string, edits string, turns array<struct<role: string, text: string>>")


def summarise(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults found, cost and letters of the edits, and the digest of the repaired text.

    The parts of a conversation pass by in order, so a task holds one of them at a time. A
    conversation of which no turn is left has zeros, no edits and the digest of an empty text.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = repaired.withColumn("lines", lines).withColumn("kept", F.size("turns")).drop("turns")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = pa.schema([("conv_id", id_type(kind)), *[(n, pa.int64()) for n in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def join(conversation: object, parts: Iterator[dict]) -> dict:
        total, digest, edits = dict.fromkeys(counts, 0), sha256(), []
        low = high = closes = None
        numbers, started = 0, False
        for part in parts:
            for name in (*FAULTS, "illegal", "cost"):
                total[name] += part[name]
            total["illegal"] += closes is not None and closes + part["opens"] not in LEGAL
            closes = part["closes"]
            if part["low"] is not None:
                numbers += part["numbers"] - (part["low"] == high)
                low, high = part["low"] if low is None else low, part["high"]
            if part["kept"]:
                digest.update((("\n" if started else "") + part["lines"]).encode("utf-8", "surrogatepass"))
                started = True
            edits.append(part["edits"])
        total["gaps"] = 0 if low is None else high - low + 1 - numbers
        return {"conv_id": conversation, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()} | total

    def join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches((join(*run) for run in groupby(rows, itemgetter("conv_id"))), schema)

    longs = ", ".join(f"{n} long" for n in counts)
    found = parts.mapInArrow(join_all, f"conv_id {kind}, {longs}, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "of")
    ids = conversations.select("conv_id").distinct()
    all_ids = ids.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return all_ids.fillna(0, counts).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
