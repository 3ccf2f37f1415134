"""Conversation repair against trying all edits. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import Repair, repair_conversations, repair_reports

TEXTS = ["Yes.", "No!", "What?", "cut sho", " \n", "", "漢字"]
ROLES = ["user", "assistant", "system", "tool", ""]


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def try_all(turns):
    """The cheapest and then first-sorting edits, by trying every one."""
    faults, best = faults_of(turns), []

    def go(at, kept, cost, audit):
        if cost > 2 * len(turns) or best and cost > best[0][0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            best[:] = [min([*best, (cost, audit, kept)])]
        for role in ("user", "assistant"):
            go(at, [*kept, (role, "")], cost + 5, audit + "I")
        if at < len(turns):
            go(at + 1, kept, cost + 2, audit + "D")
            if faults[at] in (None, "truncated"):
                more, (own, text) = 5 * (faults[at] is not None), turns[at]
                go(at + 1, [*kept, (own, text)], cost + more, audit + "K")
                for role in ("user", "assistant"):
                    go(at + 1, [*kept, (role, text)], cost + more + 1, audit + "R")

    go(0, [], 0, "")
    return best[0]


def repaired(turns):
    repair, rows = Repair(), []
    for i, (role, text) in enumerate(turns):
        rows += repair.add(i, role, text)
    rows += repair.finish()
    kept = [(role, text) for _, edit, role, text, *_ in rows if edit != "D"]
    return sum(r[4] for r in rows), "".join(r[1] for r in rows), kept


@pytest.mark.parametrize("window", [1, 3, 512])
def test_cheapest_edits(monkeypatch, window):
    monkeypatch.setattr(conversation_repair, "WINDOW", window)
    rng = random.Random(window)
    for _ in range(150):
        turns = [(rng.choices(ROLES, (6, 6, 2, 1, 1))[0], rng.choice(TEXTS)) for _ in range(rng.randrange(6))]
        assert repaired(turns) == try_all(turns), turns


def test_long_conversations_hold_few_turns():
    rng, repair, held, n = random.Random(1), Repair(), 0, 0
    for i in range(20_000):
        n += len(list(repair.add(i, rng.choice(ROLES[:3]), f"Turn {i}.")))
        held = max(held, len(repair.turns))
    assert held <= 2 * conversation_repair.WINDOW
    assert n + len(list(repair.finish())) >= 20_000


def test_reports(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Because."),
        (2, None, "user", "Hi."), (2, None, "assistant", None), (3, 7, None, "Lost."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edits = repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(edits).collect()}
    assert got == {
        1: (3, 0, 1, 0, 1, 2, "KKDK"),
        2: (0, 1, 0, 0, 0, 4, "DD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair_reports(repair_conversations(turns.where("false"))).count() == 0
