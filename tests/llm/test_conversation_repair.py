"""Conversation repair against an exhaustive search.  All messages are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from orbitkit.llm import conversation_repair as repair


def cheapest(messages: tuple, state: int = repair.START, inserted: int = 0) -> tuple[int, str]:
    """Least (cost, edits) over (initial, fault) pairs, by trying everything."""

    @functools.lru_cache(None)
    def best(i: int, state: int, inserted: int) -> tuple[int, str]:
        role = repair.wanted_role(state)[0]
        steps = []
        if inserted < 3:
            steps.append((5, "I", i, repair.NEXT[state, role], inserted + 1))
        if i < len(messages):
            initial, fault = messages[i]
            steps.append((2, "D", i + 1, state, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                steps.append((1 + extra, "R", i + 1, repair.NEXT[state, role], 0))
                if (state, initial) in repair.NEXT:
                    steps.append((extra, "K", i + 1, repair.NEXT[state, initial], 0))
        ways = [(0, "")] if i == len(messages) and state in repair.COMPLETE else []
        for cost, edit, *place in steps:
            more, edits = best(*place)
            ways.append((cost + more, edit + edits))
        return min(ways, default=(10**9, ""))

    return best(0, state, inserted)


@pytest.mark.parametrize("block", [1, 3, 10])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        messages = [(rng.choice("suauax "), rng.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 9))]
        rows = [{"role": role, "text": str(i), "fault": fault} for i, (role, fault) in enumerate(messages)]
        edited = list(repair.repaired(7, iter(rows)))
        assert (sum(m["cost"] for m in edited), "".join(m["edit"] for m in edited)) == cheapest(tuple(messages))


def test_long_conversation_is_not_held():
    """A message leaves soon after it came, in a conversation without an end in sight."""
    taken = 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield {"role": ("user", "assistant")[taken % 2], "text": ".", "fault": None}

    edited = repair.repaired(1, endless())
    for written in range(1, 5000):
        next(edited)
        assert taken - written <= 4 * repair.BLOCK


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_summaries(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 7, "user", "Two?"), (2, 9, "assistant", "Three, \n"),
        (3, None, None, "Who?"), (3, None, "user", None), (3, None, "assistant", "Me."),
        (4, 1, "assistant", " \n"), (None, 1, "user", "Lost."), (None, 2, "assistant", "x" * 300_000 + "."),
    ]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r["conv_id"]: r.asDict() for r in repair.repair_summaries(messages).collect()}

    def wanted(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, text):
        return {
            "conv_id": conv_id, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
            "illegal": illegal, "cost": cost, "audit": audit, "repaired_sha256": sha(text),
        }

    assert found[1] == wanted(1, 0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello.\nassistant:Hi!")
    # The repeated and the cut-off message go; the second question takes the other role.
    assert found[2] == wanted(2, 2, 0, 1, 1, 2, 5, "KDRD", "user:One.\nassistant:Two?")
    # A null role sorts as a space, before the others.
    assert found[3] == wanted(3, 0, 1, 0, 0, 1, 3, "RKD", "user:Who?\nassistant:Me.")
    assert found[4] == wanted(4, 0, 1, 0, 0, 0, 2, "D", "")
    assert found[None] == wanted(None, 0, 0, 0, 0, 0, 0, "KK", "user:Lost.\nassistant:" + "x" * 300_000 + ".")
    assert repair.repair_summaries(messages.limit(0)).collect() == []


def test_inserted_message(spark):
    """A cheap way out is missing where both messages are sound and out of turn."""
    messages = spark.createDataFrame([(1, 1, "user", "A.")], "conv_id long, turn long, role string, text string")
    assert [(m.edit, m.new_role, m.text) for m in repair.repair_messages(messages).collect()] == [("D", None, "A.")]
    both = repair.cheapest_edits({repair.AFTER_USER: (0, "")}, [], True)
    assert both == {repair.AFTER_ASSISTANT: (5, "I")}
