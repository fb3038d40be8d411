"""Conversation repair against every edit script of small conversations.

All turns are made up for these tests.
"""

from __future__ import annotations

import heapq
import random
import re

import pytest

from fleetspark.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns: str) -> tuple[int, str]:
    """The least (cost, audit) over all edit scripts, by a search through (turn, last letters)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, made = heapq.heappop(heap)
        if (audit, made) in done:
            continue
        done.add((audit, made))
        if i == len(turns) and SOUND.fullmatch(made):
            return cost, audit
        if len(made) > len(turns) + 3:
            continue
        steps = []
        if i < len(turns):
            turn, more = turns[i], 3 * (turns[i] in "SUA!")
            steps.append((4, "D", 1, ""))
            if turn != "x":
                if turn.lower() in "sua":
                    steps.append((more, "K", 1, turn.lower()))
                steps += [(3 + more, "R", 1, c) for c in "ua" if c != turn.lower()]
        steps += [(3, "I", 0, c) for c in "ua"]
        for extra, edit, used, letter in steps:
            then = made + letter
            if re.fullmatch(r"s?(ua)*u?", then):
                heapq.heappush(heap, (cost + extra, audit + edit, i + used, then))


@pytest.mark.parametrize("block", [2, 3, 16])
def test_audits_match_a_search_through_all_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    conversations.repair.cache_clear()
    rng = random.Random(block)
    for _ in range(400):
        turns = "".join(rng.choice("suauauaxSUAUA?!") for _ in range(rng.randrange(8)))
        assert conversations.repair(turns) == cheapest(turns), turns
    conversations.repair.cache_clear()


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(1)
    turns = "".join(rng.choice("uauauauauauauaxU") for _ in range(5_000))
    cost, audit = conversations.repair(turns)
    assert len(audit.replace("I", "")) == len(turns)
    assert cost >= 4 * turns.count("x")


def test_tables(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"),
            (1, 5, "user", "Bye!"), (2, None, None, None), (2, 0, "user", " \n"), (3, 0, "assistant", "Yes."),
            (None, 1, "user", "No id?"), (None, 2, "assistant", "None. ")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    judged = conversations.judge(turns.repartition(4))
    found = {r.conv_id: r for r in judged.collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[f] for f in fields) for k, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 10, "KKDKKI"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    kept = conversations.repaired_turns(turns, judged).collect()
    by_id = {k: [(r.edit, r.role, r.text) for r in kept if r.conv_id == k] for k in found}
    assert by_id == {
        1: [("K", "system", "Be brief."), ("K", "user", "Hello?"), ("K", "assistant", "Hi"), ("K", "user", "Bye!"),
            ("I", "assistant", "")],
        2: [], 3: [("I", "user", ""), ("K", "assistant", "Yes.")],
        None: [("K", "user", "No id?"), ("K", "assistant", "None. ")]}
    none = turns.where("conv_id = 9")
    assert conversations.repaired_turns(none, conversations.judge(none)).count() == 0
