"""Conversation repair against a search over all edits of short conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from gamelens.llm import repair

TURNS = "turn long, text string, role string, conv_id long, cost long"


def search(turns):
    """Cost, audit and lines of the best repair, by trying edits in order of (cost, audit)."""
    seen, heap = set(), [(0, "", 0, ())]
    while heap:
        cost, audit, at, lines = heapq.heappop(heap)
        initials = "".join(line[:1] for line in lines)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        if not re.fullmatch("(s|s?(ua)+u?|s?u)?", initials) or (at, initials, audit) in seen:
            continue
        seen.add((at, initials, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 1, audit + "R", at + 1, (*lines, f"{new}:{text}")))


def expected(rows):
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text)
                   for turn, text, role in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip("\t\n\x0b\x0c\r ")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = {turn for turn, *_ in rows if turn is not None}
    cost, audit, lines = search([(role, text, f) for (_, role, text), f in zip(rows, faults)])
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    # Made up for the test: short turns with faults, ties, null fields and unknown roles.
    draw = random.Random(11)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? \n", "cut off", "and then", "", " \t", None, "\x85", "Fine. é"]
    return {conv_id: [(draw.choice([None, *range(9)]), draw.choice(texts), draw.choice(roles))
                      for _ in range(draw.randrange(1, 7))] for conv_id in range(250)}


def test_repair_equals_search(spark, conversations):
    rows = [(*turn, conv_id, 1) for conv_id, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in [*conversations, -5, -5]], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair.repair(table, ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert found == {-5: (0, 0, 0, 0, 0, 0, "", empty),
                     **{conv_id: expected(turns) for conv_id, turns in conversations.items()}}


def test_blocks_equal_single_turns():
    draw = random.Random(4)
    for length in range(60):
        kinds = bytes(draw.choices(range(9), k=length))
        costs = (0, 10, 5, 0)
        for kind in reversed(kinds):
            costs = repair.costs_before(kind, costs)
        assert repair.cheapest_edits(kinds)[0] == costs[0]


def test_no_turns(spark):
    table = spark.createDataFrame([], TURNS)
    assert repair.repair(table).collect() == []


def test_long_conversation_without_id(spark):
    turns = [(i, f"Turn {i}.", "user" if i % 2 == 0 else "assistant", None, 0)
             for i in range(20_001)]
    [row] = repair.repair(spark.createDataFrame(turns, TURNS)).collect()
    assert (row.conv_id, row.cost, len(row.audit)) == (None, 2, 20_001)
