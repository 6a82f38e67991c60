"""Conversation repair, checked against a plain dynamic program over made-up conversations."""

import hashlib
import random

import pytest

from tradelake.llm.turn_repair import ENDINGS, START, cheapest_script, repair_conversations, repair_report

ALLOWED = {0: "su", 1: "u", 2: "a", 3: "u"}
AFTER = {"s": 1, "u": 2, "a": 3}
FULL = {"u": "user", "a": "assistant"}


def _best(turns):
    """Cheapest script over (role, text, fault) turns, and the repaired turns, by trying every edit at every turn."""
    def with_inserts(states):
        for _ in range(3):
            for state, (cost, script, out) in list(states.items()):
                for r in ALLOWED[state].replace("s", ""):
                    keep(states, AFTER[r], (cost + 5, script + "I", [*out, (FULL[r], "")]))
        return states

    def keep(states, state, value):
        if state not in states or value[:2] < states[state][:2]:
            states[state] = value

    states = with_inserts({0: (0, "", [])})
    for role, text, fault in turns:
        later = {}
        for state, (cost, script, out) in states.items():
            keep(later, state, (cost + 2, script + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            for r in ALLOWED[state]:
                if role[:1] == r:
                    keep(later, AFTER[r], (cost + extra, script + "K", [*out, (role, text)]))
                if r != "s":
                    keep(later, AFTER[r], (cost + 1 + extra, script + "R", [*out, (FULL[r], text)]))
        states = with_inserts(later)
    return min((states[s] for s in (0, 3) if s in states), key=lambda v: v[:2])


def _expected(rows):
    turns, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, script, out = _best(turns)
    return cost, script, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_search_equals_a_dynamic_program():
    rng = random.Random(3)
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    for _ in range(3000):
        letters = "".join(rng.choice("suaoSUAO" if rng.random() < 0.5 else "ua") for _ in range(rng.randrange(9)))
        turns = [(roles[c.lower()], "x", "truncated" if c.isupper() else None) for c in letters]
        assert cheapest_script(letters, START, ENDINGS) == _best(turns)[:2], letters


@pytest.fixture
def conversations(spark):
    """Made-up turns: sound and broken conversations, one of 3,000 turns, NULLs and repeated rows."""
    rng = random.Random(8)
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (2, None, None, None),
            (2, 5, "user", "Hm."), (3, 0, "assistant", "A."), (3, 0, "assistant", "A."), (None, 1, "user", "Who"), (5, 1, "user", " \n")]
    rows += [(4, i + i // 500, rng.choice(["user", "assistant", "assistant", "tool", "system"]),
              f"{'again' if rng.random() < 0.2 else i}{rng.choice('.!?,')}") for i in range(3000)]
    rng.shuffle(rows)
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "conv_id long, turn long, role string, text string, script int, piece string")


def test_long_and_odd_conversations_equal_a_dynamic_program(conversations):
    got = {r.conv_id: r for r in repair_report(repair_conversations(conversations)).collect()}
    groups = {}
    for r in conversations.collect():
        groups.setdefault(r.conv_id, []).append(
            ((r.turn is not None, r.turn or 0), r.role or " ", " " if r.text is None else r.text))
    assert set(got) == set(groups)
    for conv, rows in groups.items():
        row = got[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == _expected(sorted(rows)), conv
    assert (got[4].gaps, got[2].gaps, got[2].blank, got[3].duplicate) == (5, 0, 1, 1)


def test_edits_carry_the_repaired_turns(conversations):
    rows = repair_conversations(conversations.where("conv_id = 1 OR conv_id IS NULL")).collect()
    assert [(r.edit, r.new_role, r.text) for r in rows if r.conv_id == 1] == [
        ("K", "system", "Rules."), ("K", "user", "Why?"), ("K", "assistant", "So.")]
    assert [(r.edit, r.fault, r.new_role) for r in rows if r.conv_id is None] == [("D", "truncated", None)]


def test_no_turns_give_no_conversations(conversations):
    assert repair_report(repair_conversations(conversations.limit(0))).count() == 0
