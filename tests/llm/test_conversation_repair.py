"""Conversation repair against all possible edits, on made-up turns."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketfin.llm.conversation_repair import Repair, repair_conversations, summarise_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """The least (cost, edits) over all edits with up to two insertions at any place; rows are (role, fault)."""
    best = None
    for chosen in product("KRD", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, (_, f) in zip(chosen, rows)):
            continue
        for gaps in product(range(3), repeat=len(rows) + 1):
            edits = "".join("I" * n + e for n, e in zip(gaps, (*chosen, "")))
            cost = 2 * edits.count("I") + 2 * edits.count("R") + 3 * edits.count("D") + sum(
                e != "D" and f == "truncated" for e, (_, f) in zip(chosen, rows))
            if best and (cost, edits) >= best:
                continue
            left = [r for e, (r, _) in zip(chosen, rows) if e != "D"]
            slots = [left.pop(0)[0] if e == "K" else (left and e == "R" and left.pop(0) and "") or "" for e in edits if e != "D"]
            if any(SOUND.fullmatch("".join(s or r for s, r in zip(slots, fill))) for fill in (
                    ["ua"[(i + shift) % 2] for i in range(len(slots))] for shift in (0, 1))):
                best = cost, edits
    return best


def test_survivors_equal_all_possible_edits():
    pick = random.Random(4)
    for _ in range(120):
        rows = [(pick.choice(["user", "user", "assistant", "assistant", "system", " "]),
                 pick.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(pick.randint(1, 4))]
        repair, edits = Repair(), ""
        for row in rows:
            repair.read(*row)
            edits += "".join(m.edits for m in repair.final())
        end = repair.end()
        (survivor,) = repair.alive.values()
        edits += "".join(m.edits for m in repair.final()) + end
        assert (survivor.cost + 2 * len(end), edits) == plain_repair(rows)


def test_few_edits_stay_open():
    repair, open_ = Repair(), 0
    for i in range(5000):
        repair.read("user" if i % 7 else "assistant", None if i % 5 else "truncated")
        list(repair.final())
        depth, node = 0, next(iter(repair.alive.values())).node
        while node is not repair.root:
            node, depth = node.parent, depth + 1
        open_ = max(open_, depth)
    assert open_ < 20


def rows_of(spark, rows):
    """Turns with extra columns named like ones that the repair uses."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows],
                                 "conv_id long, turn long, role string, text string, place string, id string, number string")


def test_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "two"), (2, 4, "user", " \n"),
        (3, 1, None, "No role."), (3, None, "assistant", None), (None, 5, "assistant", "No id!"), (4, None, "user", ""),
    ]
    repaired = repair_conversations(rows_of(spark, rows))
    assert repaired.count() == len(rows)
    ids = rows_of(spark, [*rows, (9, 0, "user", "gone")])
    found = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(repaired, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hello."))
    assert found[2] == (2, 1, 1, 1, 1, 7, "KDKD", sha("user:One.", "assistant:two"))
    assert found[3] == (0, 1, 0, 0, 1, 6, "DD", sha())
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:No id!"))
    assert found[4] == (0, 1, 0, 0, 0, 3, "D", sha()) and found[9] == (0, 0, 0, 0, 0, 0, "", sha())
    assert summarise_repairs(repair_conversations(rows_of(spark, rows).limit(0)), ids).where("audit = ''").count() == 6


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_a_conversation_over_many_tasks_is_one(spark, tasks):
    pick = random.Random(6)
    rows = [(c, i, pick.choice(["user", "assistant", "system"]), f"text {pick.randint(0, 900)}" + pick.choice([".", "", "!"]))
            for c, n in ((1, 3), (2, 3000), (3, 5)) for i in range(n)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        repaired = repair_conversations(rows_of(spark, rows).repartition(5))
        got = {r["conv_id"]: r for r in summarise_repairs(repaired, rows_of(spark, rows)).collect()}
        spread = repaired.where("conv_id = 2").select(F.shiftright("place", 40)).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert (spread > 1) == (tasks != "1")
    for conversation in (1, 2, 3):
        repair, edits, seen, last, illegal = Repair(), "", set(), None, 0
        for _, _, role, text in (r for r in rows if r[0] == conversation):
            fault = "duplicate" if (role, text) in seen else None if text[-1] in ".!" else "truncated"
            seen.add((role, text))
            illegal += last is not None and last[0] + role[0] not in ("su", "ua", "au")
            last = role
            repair.read(role, fault)
            edits += "".join(m.edits for m in repair.final())
        end = repair.end()
        (survivor,) = repair.alive.values()
        edits += "".join(m.edits for m in repair.final()) + end
        row = got[conversation]
        assert (row["audit"], row["cost"], row["illegal"]) == (edits, survivor.cost + 2 * len(end), illegal)
