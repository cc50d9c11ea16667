"""Conversation repair against a search through all edits, on invented chat turns."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from veil.llm import turns as module
from veil.llm.turns import edited, repair, summarise

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def every_repair(turns):
    """Cost and letters of every way to edit ``turns`` with up to two insertions before each turn and at the end."""
    gaps = ("", "I", "II")
    for letters in product("KRD", repeat=len(turns)):
        if any(t["fault"] in ("blank", "duplicate") and edit != "D" for t, edit in zip(turns, letters)):
            continue
        for inserted in product(gaps, repeat=len(turns) + 1):
            audit = "".join(g + e for g, e in zip(inserted, [*letters, ""]))
            shape, turn = "", iter(turns)
            cost = 0
            for edit in audit:
                cost += COSTS[edit]
                t = next(turn) if edit != "I" else None
                if edit == "D":
                    continue
                if t and t["fault"]:
                    cost += 3
                shape += t["role"][0] if edit == "K" else "a" if shape.endswith("u") else "u"
            if re.fullmatch("(s?(ua)+)?", shape):
                yield cost, audit


@pytest.mark.parametrize("seed", range(40))
def test_the_cheapest_first_edits_win(seed):
    rng = random.Random(seed)
    turns = [{"role": rng.choice(["system", "user", "user", "assistant", "tool"]), "text": f"t{i}", "fault": rng.choice([None] * 5 + ["blank", "duplicate", "truncated"])} for i in range(rng.randint(1, 5))]
    cost, letters, repaired = edited(turns, module.START, None)
    assert (cost, letters) == min(every_repair(turns))
    assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in repaired))


@pytest.fixture
def small_tasks(spark):
    """Small tasks are not joined into larger ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_conversations_over_many_tasks_equal_those_in_one(spark, small_tasks):
    rng = random.Random(3)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"line {rng.randrange(900)}{rng.choice(['.', '', '?'])}") for i in range(3000)]
    rows += [(c, t, "user" if t % 2 else "assistant", "Yes.") for c in range(2, 30) for t in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = turns.select("conv_id")
    spread = repair(turns)
    assert spread.where("conv_id = 1").count() > 1
    got = {r.conv_id: r for r in summarise(spread, ids).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        whole = repair(turns)
        assert whole.where("conv_id = 1").count() == 1
        assert {r.conv_id: r for r in summarise(whole, ids).collect()} == got
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_turns(spark):
    rows = [
        (1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "Well\x0b"),
        (2, None, "user", "a?"), (2, 5, "assistant", "b!"), (None, 1, "user", "No number."), (3, 1, "user", " \t"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as task", "2 as same", "3 as part")
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in summarise(repair(turns), ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got[1][1:] == (3, 1, 1, 1, 2, 11, "DKDK", digest("user:Hi.\nassistant:Well\x0b"))
    assert got[2][1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:a?\nassistant:b!"))
    assert got[None][1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:No number.\nassistant:"))
    assert got[3][1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert got[4][1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert summarise(repair(turns.limit(0)), ids.limit(0)).collect() == []
