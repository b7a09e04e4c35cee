"""Repairs against an exhaustive search, and blocks against conversations solved whole."""

import hashlib
import heapq
import random
import re

import pytest

from lexiflow.llm import conversations as C
from lexiflow.llm import queries

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(rows):
    """The cheapest, then ASCII-least repair of ``(role, text)`` rows, by a search over all edits."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    waiting, least, found = [(0, "", 0, "", ())], None, []
    while waiting:
        cost, audit, i, initials, turns = heapq.heappop(waiting)
        if least is not None and cost > least:
            break
        if i == len(rows) and SOUND.fullmatch(initials):
            least = cost
            found.append((audit, cost, turns))
        ways = [(3, "I", i, (r, "")) for r in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            ways.append((4, "D", i + 1, None))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                ways += [(extra, "K", i + 1, (role, text)), *((3 + extra, "R", i + 1, (r, text)) for r in ("user", "assistant"))]
        for price, letter, j, turn in ways:
            now = initials + turn[0][:1] if turn else initials
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(waiting, (cost + price, audit + letter, j, now, turns + (turn,) * bool(turn)))
    audit, cost, turns = min(found)
    told = "\n".join(f"{r}:{t}" for r, t in turns)
    return cost, audit, hashlib.sha256(told.encode()).hexdigest(), [faults.count(f) for f in C.FAULTS]


def _invented(seed, size):
    """Made-up turns, many of them broken on purpose."""
    r = random.Random(seed)
    return [(r.choice(["user", "assistant", "user", "assistant", "system", "tool"]), r.choice(["Yes.", "No!", "why", "", " \t", f"Text {r.random()}.", f"cut {r.random()}"])) for _ in range(size)]


def _frame(spark, conversations):
    rows = [(i, t, *row) for i, rows in conversations.items() for t, row in enumerate(rows)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def _repairs(spark, conversations):
    messages = _frame(spark, conversations)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return {r.conv_id: r for r in queries.conversation_repairs(messages, ids).collect()}


@pytest.mark.parametrize("block", [1, 2, C.BLOCK_ROWS])
def test_matches_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_ROWS", block)
    conversations = {seed: _invented(seed, seed % 7) for seed in range(120)}
    for i, r in _repairs(spark, conversations).items():
        cost, audit, digest, faults = plain_repair(conversations[i])
        assert (r.cost, r.audit, r.repaired_sha256, [r.blank, r.duplicate, r.truncated]) == (cost, audit, digest, faults), conversations[i]


def test_gaps_and_illegal_neighbours(spark):
    rows = [(1, 2, "user", "A."), (1, 5, "user", "B."), (1, 5, "system", "C."), (1, None, "user", "D."), (2, None, None, None)]
    found = queries.conversation_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.range(1, 4).toDF("conv_id"))
    got = {r.conv_id: (r.gaps, r.illegal, r.blank) for r in found.collect()}
    assert got == {1: (2, 2, 0), 2: (0, 0, 1), 3: (0, 0, 0)}


def test_long_conversation_is_sound_after_repair(spark):
    repaired = C.repair(C.numbered(_frame(spark, {1: _invented(7, 10_000)}))).filter("edit <> 'D'").orderBy("number", "place").collect()
    assert SOUND.fullmatch("".join(r.role[0] for r in repaired))
    assert len(repaired) > 1000


def test_empty_table(spark):
    assert C.repair(C.numbered(_frame(spark, {1: [("user", "x")]}).limit(0))).count() == 0
