"""Repair damaged conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. Turns may be kept, given another role, deleted or
inserted (without text) until the roles fit; every edit has a price. A
conversation's edits are a path through a lattice of rows passed and roles seen
last, and the cheapest path is found by searching from both ends at once. Of
equally cheap repairs the one whose edit initials sort first is taken.

Conversations are read in order as a stream. Only the rows whose edit is not yet
certain are held, so a conversation of any length needs bounded memory, apart
from 16 bytes for each different turn, by which repetitions are recognised.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What was seen last: nothing, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# From what was seen last, by a role's initial, to what is seen next.
STEPS = [(NOTHING, "s", SYSTEM), (NOTHING, "u", USER), (SYSTEM, "u", USER), (USER, "a", ASSISTANT), (ASSISTANT, "u", USER)]
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Whatever can follow one state can also follow any other, after two insertions at most
# or after one and a deletion. A state that costs more than that beyond another is lost.
CATCH_UP = 2 * INSERT
# Rows that are searched together.
WINDOW = 512

_SPACE = " \t\n\v\f\r"


@dataclass
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None
    #: Whether the role may not follow the role before it.
    illegal: bool

    @property
    def initial(self) -> str:
        return self.role[:1]


def _edits(turns: list[Turn], node: tuple[int, int], forward: bool) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """The edits that leave a node (or lead to it): initial, price, other node."""
    at, state = node
    row, beyond = (at, at + 1) if forward else (at - 1, at - 1)
    turn = turns[row] if 0 <= row < len(turns) else None
    if turn:
        yield "D", DELETE, (beyond, state)
    for before, initial, after in STEPS:
        if state != (before if forward else after):
            continue
        other = after if forward else before
        if initial in ROLES:
            yield "I", INSERT, (at, other)
        if turn and turn.fault in (None, "truncated"):
            price = TRUNCATED if turn.fault else 0
            if turn.initial == initial:
                yield "K", price, (beyond, other)
            if initial in ROLES:
                yield "R", price + REROLE, (beyond, other)


def cheapest_edits(
    turns: list[Turn], starts: dict[int, tuple[int, str]], ends: tuple[int, ...]
) -> tuple[int, str] | None:
    """Price and initials of the best edits that lead from one of the ``starts``
    (states with the price and initials so far) over all turns to one of the ``ends``.

    Two searches, one from each end, settle nodes by price. Free edits always pass a
    row, so among equal prices the node with more rows behind it comes last, and its
    initials are final by then. The searches go on until no unseen crossing can be as
    cheap as the best one; then all crossings of that price are compared.
    """
    labels = [{(0, s): x for s, x in starts.items()}, {(len(turns), s): (0, "") for s in ends}]
    heaps = [[(price, 0, node) for node, (price, _) in side.items()] for side in labels]
    for heap in heaps:
        heapq.heapify(heap)
    settled: list[set] = [set(), set()]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0][:2] <= heaps[1][0][:2] else 1
        price, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        initials = labels[side][node][1]
        if node in labels[1 - side]:
            best = min(best, price + labels[1 - side][node][0])
        for initial, more, other in _edits(turns, node, forward=side == 0):
            new = (price + more, initials + initial if side == 0 else initial + initials)
            if other not in labels[side] or new < labels[side][other]:
                labels[side][other] = new
                passed = other[0] if side == 0 else len(turns) - other[0]
                heapq.heappush(heaps[side], (new[0], passed, other))
    found = []
    for node, (price, initials) in labels[0].items():
        crossings = [("", 0, node), *_edits(turns, node, forward=True)]
        found += [
            (price + more + labels[1][other][0], initials + initial + labels[1][other][1])
            for initial, more, other in crossings
            if other in labels[1]
        ]
    return min(found, default=None)


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self):
        self.states = {NOTHING: (0, "")}
        self.turns: list[Turn] = []  # those whose edit is open
        self.solved = 0  # how many of them the states have passed
        self.last = NOTHING
        self.before = None
        self.seen: set[bytes] = set()

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; gives the edits that have become certain."""
        last = text.rstrip(_SPACE)[-1:]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if digest in self.seen else None if last in ".!?" else "truncated"
        self.seen.add(digest)
        illegal = self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.turns.append(Turn(turn, role, text, fault, illegal))
        if len(self.turns) - self.solved >= WINDOW:
            yield from self.search([(NOTHING,), (SYSTEM,), (USER,), (ASSISTANT,)])

    def finish(self) -> Iterator[tuple]:
        yield from self.search([COMPLETE])

    def search(self, goals: list[tuple[int, ...]]) -> Iterator[tuple]:
        """Pass the open turns, then settle the edits that all states agree on."""
        reached = {goal[-1]: cheapest_edits(self.turns[self.solved :], self.states, goal) for goal in goals}
        reached = {state: x for state, x in reached.items() if x}
        least = min(price for price, _ in reached.values())
        self.states = {s: (price - least, initials) for s, (price, initials) in reached.items() if price <= least + CATCH_UP}
        self.solved = len(self.turns)
        certain = os.path.commonprefix([initials for _, initials in self.states.values()])
        self.states = {s: (price, initials[len(certain) :]) for s, (price, initials) in self.states.items()}
        yield from self.apply(certain)

    def apply(self, initials: str) -> Iterator[tuple]:
        passed = 0
        for edit in initials:
            turn = None if edit == "I" else self.turns[passed]
            passed += edit != "I"
            role, text, price = (turn.role, turn.text, 0) if turn else (None, "", INSERT)
            if edit in "IR":
                role = ROLES[next(i for s, i, _ in STEPS if s == self.last and i in ROLES)]
                price = INSERT if edit == "I" else REROLE
            if edit == "D":
                price = DELETE
            else:
                self.last = next(after for s, i, after in STEPS if s == self.last and i == role[:1])
                price += TRUNCATED if turn and turn.fault else 0
            yield turn and turn.turn, edit, role, text, price, turn and turn.fault, bool(turn and turn.illegal), turn is not None
        del self.turns[:passed]
        self.solved -= passed


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, one row for each, in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns are taken by number, nulls first, and equal numbers by role and text. A
    null role fits nowhere, and a null text is blank. Turns without a conversation form
    one together.

    Returns ``conv_id``, ``step`` (from 0), ``turn``, ``edit`` (K keep, R give another role,
    D delete, I insert), ``role`` and ``text`` after the edit, its ``price``, the ``fault``
    found (blank, duplicate of an earlier turn, truncated, or null), whether the turn's
    role was ``illegal`` after the one before it, and ``original`` (false if inserted). The
    repaired conversation is what remains without the rows marked D.
    """
    columns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    kinds = {
        "conv_id": id_type, "step": "long", "turn": turn_type, "edit": "string", "role": "string", "text": "string",
        "price": "long", "fault": "string", "illegal": "boolean", "original": "boolean",
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair, step, rows, types = None, None, 0, [], None

        def packed() -> pa.RecordBatch:
            nonlocal rows
            done, rows = rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], list(kinds))

        def take(edits: Iterator[tuple]) -> None:
            nonlocal step
            for edit in edits:
                rows.append((conversation, step, *edit))
                step += 1

        for batch in batches:
            types = types or [
                batch.column(0).type, pa.int64(), batch.column(1).type, *[pa.string()] * 3, pa.int64(), pa.string(), *[pa.bool_()] * 2,
            ]
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv_id != conversation:
                    if repair:
                        take(repair.finish())
                    conversation, repair, step = conv_id, Repair(), 0
                take(repair.add(turn, role, text))
                if len(rows) >= 4096:
                    yield packed()
        if repair:
            take(repair.finish())
        if rows:
            yield packed()

    ordered = columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``: ``gaps`` in the
    turn numbers, how many turns were ``blank``, ``duplicate``, ``truncated`` or
    ``illegal``, the ``cost`` of the repair and its ``audit``, the initials of all edits."""

    def count(condition: Column) -> Column:
        return F.count_if(condition)

    turn_numbers = edits.where("original").groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    reports = edits.groupBy("conv_id").agg(
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.sum("price").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda x: x["edit"]), "").alias("audit"),
    )
    same = reports["conv_id"].eqNullSafe(turn_numbers["conv_id"])
    return reports.join(turn_numbers, same).drop(turn_numbers["conv_id"]).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
