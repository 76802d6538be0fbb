"""Repairing the structure of conversations at least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Turns can be kept, given another role or deleted,
and empty turns can be inserted; each edit has a cost.  The cheapest edits
are a shortest path through the turns (Viterbi): for each state that the
repaired conversation can be in, one survivor.

Survivors share their past in a tree whose nodes count how many survivors
need them.  As soon as all survivors have a common ancestor, the edits up to
it are final and leave the tree, so memory holds only what is undecided.  Of
survivors with equal cost the one with the least edits as text wins.  The
order of the survivors' complete undecided edits is carried from turn to turn:
no text of edits is the beginning of another one at the same turn, so the
order never has to be worked out again.

That order and the costs also let parts of a conversation be solved apart:
turns are dealt to tasks in their order, a long conversation over several, and
a table with one row for each part says in which state each begins and ends.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.shared import stored

WHITE = " \t\n\x0b\f\r"
#: States of the repaired conversation: nothing yet, or the last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: name for name, state in ROLES.items()}
#: The turn that an inserted or re-roled turn becomes after each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Empty turns that complete the conversation after each state.
CLOSE = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: SPARED[a][b]: the most that a conversation in state b can still save compared with one in state a, whatever
#: turns follow: for instance, after an assistant turn a system turn is deleted that could be kept at the start.
SPARED = {
    START: {SYSTEM: 0, USER: INSERT, ASSISTANT: 0},
    SYSTEM: {START: 2 * INSERT, USER: INSERT, ASSISTANT: 2 * INSERT},
    USER: {START: INSERT + DELETE, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {START: DELETE, SYSTEM: 0, USER: INSERT},
}
#: Initials of roles that may follow each other in a conversation.
FOLLOWING = {"su", "ua", "au"}
BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"


class Move(NamedTuple):
    edits: str
    cost: int
    kept: bool
    state: int


def _moves(role: int | None, state: int) -> list[Move]:
    """What can become of a turn with ``role`` after ``state``.

    One insertion before it can help; two lead back to where it was, and before a
    deleted turn it can as well come after."""
    moves = [Move("D", DELETE, False, state)]
    for inserted in ("", "I"):
        if NEXT[state] == role or state == START and role == SYSTEM and not inserted:
            moves.append(Move(inserted + "K", INSERT * len(inserted), True, role))
        moves.append(Move(inserted + "R", INSERT * len(inserted) + REROLE, True, NEXT[state]))
        state = NEXT[state]
    return moves


MOVES = {role: [_moves(role, state) for state in range(4)] for role in (None, SYSTEM, USER, ASSISTANT)}
DELETED = [[Move("D", DELETE, False, state)] for state in range(4)]


class Node:
    """Edits of one turn; ``children`` are the turns that survivors made of the next one."""

    __slots__ = ("parent", "move", "children")

    def __init__(self, parent: Node | None, move: Move | None):
        self.parent, self.move, self.children = parent, move, []


class Survivor(NamedTuple):
    cost: int
    order: int
    node: Node


class Repair:
    """The cheapest edits of successive turns, from one state on."""

    def __init__(self, state: int = START):
        self.root = Node(None, None)
        self.alive = {state: Survivor(0, 0, self.root)}

    def read(self, role: str, fault: str | None) -> None:
        moves = DELETED if fault in (BLANK, DUPLICATE) else MOVES[ROLES.get(role)]
        extra = TRUNCATED if fault == CUT_OFF else 0
        best: dict[int, tuple] = {}
        for state, (cost, order, node) in self.alive.items():
            for move in moves[state]:
                found = (cost + move.cost + extra * move.kept, order, move.edits)
                if move.state not in best or found < best[move.state][0]:
                    best[move.state] = found, node, move
        costs = {state: found[0] for state, (found, _, _) in best.items()}
        # Survivors that cannot catch up any more would keep their past undecided.
        best = {state: way for state, way in best.items() if not any(
            cost + SPARED[other][state] < costs[state] for other, cost in costs.items() if other != state)}
        places = {found[1:]: i for i, found in enumerate(sorted((found for found, _, _ in best.values()), key=lambda f: f[1:]))}
        before = [s.node for s in self.alive.values()]
        self.alive = {}
        for state, (found, parent, move) in best.items():
            node = Node(parent, move)
            parent.children.append(node)
            self.alive[state] = Survivor(found[0], places[found[1:]], node)
        for node in before:
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent

    def final(self) -> Iterator[Move]:
        """The edits that all survivors share and that were not given out before."""
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.move

    def end(self, state: int | None = None) -> str:
        """Decide for the survivor in ``state``, or for the cheapest complete conversation.

        Returns the insertions that complete it."""
        close = {s: "" if state is not None else CLOSE[s] for s in self.alive}
        state = state if state is not None else min(
            self.alive, key=lambda s: (self.alive[s].cost + INSERT * len(CLOSE[s]), self.alive[s].order))
        node = self.alive[state].node
        self.alive = {state: self.alive[state]}
        while node is not self.root:
            node.parent.children = [node]
            node = node.parent
        return close[state]


class Part(NamedTuple):
    """The state in which a part of a conversation begins and ends, and the role before it."""

    start: int
    end: int | None
    before: str | None


def join_parts(parts: list[dict]) -> list[Part]:
    """Where the parts of one conversation begin and end, in order.

    Each part has ``first`` and ``last``, its outer turns' roles, and ``ways``:
    rows (start, end, cost, order) with the survivors from every state."""
    alive: dict[int, tuple[int, int, tuple]] = {START: (0, 0, ())}
    for part in parts:
        best: dict[int, tuple] = {}
        for start, end, cost, order in part["ways"]:
            if start in alive:
                found = (alive[start][0] + cost, alive[start][1], order)
                if end not in best or found < best[end][0]:
                    best[end] = found, (*alive[start][2], (start, end))
        places = {found[1:]: i for i, found in enumerate(sorted((f for f, _ in best.values()), key=lambda f: f[1:]))}
        alive = {end: (found[0], places[found[1:]], path) for end, (found, path) in best.items()}
    end = min(alive, key=lambda s: (alive[s][0] + INSERT * len(CLOSE[s]), alive[s][1]))
    before = [None, *(p["last"] for p in parts)]
    path = alive[end][2]
    return [Part(s, e if i < len(path) - 1 else None, before[i]) for i, (s, e) in enumerate(path)]


def _name(conversation: Column) -> Column:
    """An id as text, never NULL."""
    return F.coalesce(F.concat(F.lit("="), conversation.cast("string")), F.lit(""))


def _find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` without their text, but with ``fault``."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    size = F.length("conversation").cast("string")
    same = F.md5(F.concat_ws(":", size, "conversation", F.length("role").cast("string"), "role", "text").cast("binary"))
    light = turns.select("number", "conversation", "turn", "role", same.alias("same"), last.alias("last"))
    # A row that many turns repeat is combined before it is sent anywhere.
    firsts = light.where("last != ''").groupBy("same").agg(F.min(F.struct("turn", "number")).alias("first"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("first.number") != F.col("number"), DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), CUT_OFF))
    return light.join(firsts, "same", "left").select("number", "conversation", "turn", "role", "same", fault.alias("fault"))


def _segments(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[bool, tuple]]:
    """The rows of a task, each with whether another conversation begins there."""
    at: object = _segments
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield row.conversation != at, row
            at = row.conversation


def _weigh_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every conversation in this task: its outer roles and the survivors from every state."""
    found: list[tuple] = []

    def close() -> None:
        if part:
            ways = [(start, end, s.cost, s.order) for start, repair in repairs.items() for end, s in repair.alive.items()]
            found.append((part[0].task, part[0].conversation, part[0].role, part[1].role, ways))

    part: list = []
    repairs: dict[int, Repair] = {}
    for new, row in _segments(batches):
        if new:
            close()
            part, repairs = [row, row], {state: Repair(state) for state in range(4)}
        part[1] = row
        for repair in repairs.values():
            repair.read(row.role, row.fault)
            for _ in repair.final():
                pass
    close()
    yield pd.DataFrame(found, columns=["task", "conversation", "first", "last", "ways"])


def _split_conversations(turns: DataFrame) -> dict[tuple[int, str], Part]:
    """Begin and end of all parts of the conversations that several tasks hold.

    A task's turns are consecutive, so it shares two conversations at most, and
    the result is bounded by the number of tasks."""
    ends = turns.groupBy("task").agg(F.min("conversation").alias("low"), F.max("conversation").alias("high"))
    outer = ends.select("task", F.explode(F.array_distinct(F.array("low", "high"))).alias("conversation"))
    shared = outer.groupBy("conversation").count().where("count > 1").select("conversation")
    ways = "ways array<struct<start int, `end` int, cost long, `order` int>>"
    rows = (turns.join(F.broadcast(shared), "conversation", "left_semi")
            .select("task", "conversation", "role", "fault")
            .mapInPandas(_weigh_parts, f"task int, conversation string, first string, last string, {ways}").collect())
    parts: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: r["task"]):
        parts.setdefault(row["conversation"], []).append(row)
    return {(row["task"], name): place for name, held in parts.items() for row, place in zip(held, join_parts(held))}


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every row of ``turns`` with its fault and its part in the cheapest repair.

    A conversation's rows are taken by turn (NULL first), rows of one turn by
    role and then in a fixed order.  A NULL role or text counts as one space.
    Columns:

    * the conversation's id, turn, role and text;
    * ``place``, which rises along each conversation;
    * ``fault``: ``blank`` (white space only), ``duplicate`` (role and text occurred
      before), ``truncated`` (does not end in ``.``, ``!`` or ``?``) or NULL, the first
      that fits;
    * ``misplaced``: whether its role cannot follow the one before it;
    * ``edits``: initials of Keep, Rerole, Delete (cost 0, 2 and 3) and Insert (2) in
      order.  Blank and duplicate rows are deleted; a truncated one that stays costs 1.
      Of the cheapest repairs the one whose edits come first in ASCII order is taken;
    * ``repaired``: the turns (role, text) that stand in the row's place.

    A NULL id is a conversation of its own.  Other columns are not read.
    """
    given = turns.select(
        F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("number"))
    given = stored(given.withColumn("conversation", _name(F.col("id"))), "turns")
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conversation", F.col("turn").asc_nulls_first(), "role", "same", "number"]
    # The tasks have to hold the same turns whenever they are read.
    dealt = (_find_faults(given).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
             .select("number", "conversation", "role", "fault", F.spark_partition_id().alias("task")).checkpoint())
    shared = _split_conversations(dealt)

    columns = ["number", "place", "fault", "misplaced", "edits", "roles"]

    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[list] = []
        waiting: deque[tuple] = deque()  # turns whose edits are not final
        repair, part, state, before, place = None, None, START, None, 0

        def settle() -> None:
            nonlocal state
            for move in repair.final():
                *row, own = waiting.popleft()
                roles = []
                for edit in move.edits:
                    if edit != "D":
                        state = ROLES[own] if edit == "K" else NEXT[state]
                        roles.append(NAMES[state])
                done.append([*row, move.edits, roles])

        def close() -> None:
            nonlocal state
            if repair:
                added = repair.end(part.end)
                settle()
                for _ in added:
                    state = NEXT[state]
                    done[-1][4] += "I"
                    done[-1][5].append(NAMES[state])

        for new, row in _segments(batches):
            if len(done) > 10_000:
                # The last one may still get insertions at the conversation's end.
                yield pd.DataFrame(done[:-1], columns=columns)
                done = done[-1:]
            if new:
                close()
                part = shared.get((row.task, row.conversation), Part(START, None, None))
                repair, state, before = Repair(part.start), part.start, part.before
            misplaced = before is not None and before[:1] + row.role[:1] not in FOLLOWING
            waiting.append((row.number, (row.task << 40) + place, row.fault, misplaced, row.role))
            before, place = row.role, place + 1
            repair.read(row.role, row.fault)
            settle()
        close()
        yield pd.DataFrame(done, columns=columns)

    mended = dealt.mapInPandas(mend, "number long, place long, fault string, misplaced boolean, edits string, roles array<string>")
    left = F.translate("edits", "D", "")
    repaired = F.transform("roles", lambda name, i: F.struct(name.alias("role"), F.when(
        F.substr(left, i + 1, F.lit(1)) == "I", "").otherwise(F.col("text")).alias("text")))
    return given.join(mended, "number").select(
        F.col("id").alias(conv_id), F.col("turn").alias(turn), F.col("role").alias(role), F.col("text").alias(text),
        "place", "fault", "misplaced", "edits", repaired.alias("repaired"))


def summarise_repairs(repaired: DataFrame, conversations: DataFrame, conv_id: str = "conv_id",
                      turn: str = "turn") -> DataFrame:
    """One row for each distinct id in ``conversations``, from the rows of ``repair_conversations``.

    Columns: the id; ``gaps``, the numbers missing between its first and last turn;
    how many rows are ``blank``, ``duplicate`` and ``truncated``; ``illegal``, the
    neighbours whose roles cannot follow each other; the repair's ``cost`` and edits
    (``audit``); and ``repaired_sha256``, the SHA-256 of its repaired turns as lines
    ``role:text``.  A conversation without rows has zeros and empty texts.

    The digest needs a conversation's text in order, so one task reads it, in a stream."""
    line = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    rows = repaired.select(
        _name(F.col(conv_id)).alias("conversation"), "place", F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("turn"),
        F.col(turn).isNotNull().alias("numbered"), "fault", "misplaced", "edits",
        F.when(F.size("repaired") > 0, F.array_join(line, "\n")).alias("lines"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "place")
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []

        def close() -> None:
            edits = "".join(audit)
            cost = DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I") + TRUNCATED * kept
            gaps = last - first + 1 - turns if turns else 0
            found.append((name, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal, cost, edits, digest.hexdigest()))

        name = None
        for new, row in _segments(batches):
            if new:
                if name is not None:
                    close()
                if len(found) == 10_000:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
                name, audit, digest, lead = row.conversation, [], hashlib.sha256(), b""
                first, last, turns, illegal, kept = 0, None, 0, 0, 0
                faults = dict.fromkeys((BLANK, DUPLICATE, CUT_OFF, None), 0)
            if row.numbered and row.turn != last:
                first, last, turns = first if turns else row.turn, row.turn, turns + 1
            faults[row.fault] += 1
            illegal += row.misplaced
            kept += row.fault == CUT_OFF and "D" not in row.edits
            audit.append(row.edits)
            if row.lines is not None:
                digest.update(lead + row.lines.encode("utf-8", "surrogatepass"))
                lead = b"\n"
        if name is not None:
            close()
        yield pd.DataFrame(found, columns=columns)

    counts = [f"{c} long" for c in columns[1:7]]
    folded = rows.mapInPandas(fold, ", ".join(["conversation string", *counts, "audit string", "repaired_sha256 string"]))
    ids = conversations.select(F.col(conv_id).alias("id")).distinct().withColumn("wanted", _name(F.col("id")))
    empty = hashlib.sha256().hexdigest()
    return ids.join(folded, F.col("wanted") == F.col("conversation"), "left").select(
        F.col("id").alias(conv_id), *[F.coalesce(c, F.lit(0)).alias(c) for c in columns[1:7]],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
