"""Repair conversations with the cheapest edits that restore the order of their roles.

A repaired conversation has the role initials `(s?(ua)+)?`: perhaps a system turn, then user and
assistant in turn. The edits, by their initials:

    Delete   2   the turn goes; blank and repeated turns must
    Insert   5   an empty turn of user or assistant
    Keep     0   the turn stays as it is
    Rerole   1   the turn changes its role to user or assistant

A truncated turn that stays costs 5 more. Of repairs with equal cost, the one whose initials come
first in ASCII order is taken.

The costs from a turn to the end, one for each state of the role order, form a vector. Less its
minimum it is one of few, so tables hold what every block of BLOCK turns does to every vector, and
a conversation is read by one lookup a block, from its end. To trace the edits, each block is
expanded again into its turns, from the vector behind it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# States of the role order: nothing yet, then after a turn of system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)
# A turn as the costs see it: 0 must go; else 1 + its initial's place here, and 4 more if truncated.
_INITIALS = "sua"
_KINDS = 9


def _kept(state: int, kind: int) -> int | None:
    """The state after keeping a turn, if it may follow."""
    to = {0: _SYSTEM, 1: _USER, 2: _ASSISTANT}.get((kind - 1) % 4)
    return to if to == _NEXT[state] or (state, to) == (_START, _SYSTEM) else None


def _edits(state: int, kind: int, after: tuple) -> dict[str, tuple[int, int]]:
    """The edits that use up a turn: their cost to the end and the state behind the turn."""
    found = {"D": (DELETE + after[state], state)}
    if kind:
        extra = TRUNCATED if kind > 4 else 0
        to = _kept(state, kind)
        if to is not None:
            found["K"] = extra + after[to], to
        found["R"] = extra + REROLE + after[_NEXT[state]], _NEXT[state]
    return found


def costs_before(kind: int, after: tuple) -> tuple:
    """Costs to the end from each state before a turn, from those behind it."""
    costs = [min(_edits(state, kind, after).values())[0] for state in range(4)]
    for _ in range(3):
        costs = [min(costs[s], INSERT + costs[_NEXT[s]]) for s in range(4)]
    return tuple(costs)


class BlockTables:
    """What each block of turns does to each vector of costs less its minimum."""

    def __init__(self):
        self.vectors = [_END]
        places = {_END: 0}
        to, cost = [], []
        for vector in self.vectors:  # grows while vectors are found
            for kind in range(_KINDS):
                before = costs_before(kind, vector)
                least = min(before)
                before = tuple(c - least for c in before)
                if before not in places:
                    places[before] = len(self.vectors)
                    self.vectors.append(before)
                to.append(places[before])
                cost.append(least)
        self.to = np.array(to).reshape(-1, _KINDS)
        self.cost = np.array(cost).reshape(-1, _KINDS)
        # A block's code has its first turn as the highest digit; its last turn is taken first.
        code = np.arange(_KINDS ** BLOCK)
        self.block_to = np.repeat(np.arange(len(self.vectors))[:, None], len(code), axis=1)
        self.block_cost = np.zeros_like(self.block_to)
        for i in range(BLOCK):
            digit = code // _KINDS ** i % _KINDS
            self.block_cost += self.cost[self.block_to, digit]
            self.block_to = self.to[self.block_to, digit]

    @functools.lru_cache(maxsize=1 << 16)
    def trace(self, state: int, kinds: bytes, vector: int) -> tuple[str, int]:
        """The edits of a block from `state` on, and the state behind it."""
        vectors = [vector]
        for kind in reversed(kinds):
            vectors.append(int(self.to[vectors[-1], kind]))
        edits = []
        for kind, behind in zip(kinds, reversed(vectors[:-1])):
            after = self.vectors[behind]
            while True:
                costs = costs_before(kind, after)
                found = _edits(state, kind, after)
                found["I"] = INSERT + costs[_NEXT[state]], _NEXT[state]
                edit = min(e for e, (cost, _) in found.items() if cost == costs[state])
                edits.append(edit)
                state = found[edit][1]
                if edit != "I":
                    break
        return "".join(edits), state


@functools.lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation, given its turns' kinds."""
    if not kinds:
        return 0, ""
    table = tables()
    first = len(kinds) % BLOCK
    digits = np.frombuffer(kinds, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64)
    codes = (digits @ _KINDS ** np.arange(BLOCK)[::-1]).tolist()
    vector, cost, behind = 0, 0, []
    for code in reversed(codes):
        behind.append(vector)
        cost += int(table.block_cost[vector, code])
        vector = int(table.block_to[vector, code])
    edits, state = table.trace(_START, kinds[:first], vector)
    for kind in reversed(kinds[:first]):
        cost += int(table.cost[vector, kind])
        vector = int(table.to[vector, kind])
    cost += table.vectors[vector][_START]
    parts = [edits]
    for at, vector in zip(range(first, len(kinds), BLOCK), reversed(behind)):
        edits, state = table.trace(state, kinds[at:at + BLOCK], vector)
        parts.append(edits)
    while state in (_SYSTEM, _USER):
        parts.append("I")
        state = _NEXT[state]
    return cost, "".join(parts)


class _Faults:
    """Counts and kinds of the turns of one conversation, one byte a turn."""

    def __init__(self):
        self.kinds = bytearray()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None

    def add(self, turn, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        place = _INITIALS.find(initial) if initial else -1
        kind = 1 + place % 4 + 4 * (fault == "truncated")
        self.kinds.append(0 if fault in ("blank", "duplicate") else kind)

    def counts(self) -> list[int]:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [gaps, self.blank, self.duplicate, self.truncated, self.illegal]


class _Repaired:
    """Digest of a conversation as its edits leave it, a turn at a time."""

    def __init__(self, audit: str):
        self.edits = iter(audit)
        self.state, self.digest, self.any = _START, hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
        self.any = True

    def _changed(self, text: str) -> None:
        self.state = _NEXT[self.state]
        self._write(_ROLE[self.state], text)

    def add(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit == "I":
                self._changed("")
                continue
            if edit == "R":
                self._changed(text)
            elif edit == "K":
                self.state = _SYSTEM if role[0] == "s" else _NEXT[self.state]
                self._write(role, text)
            return

    def hexdigest(self) -> str:
        for _ in self.edits:
            self._changed("")
        return self.digest.hexdigest()


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_SPACE = r"\x20\x09-\x0D"
_ORDER = ["turn", "role", "opening", "digest"]


def _grouped(batches: Iterator[pa.RecordBatch], start, add, finish, names, types):
    """Fold sorted rows into one row for each run of equal conv_id."""
    current, state = None, None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*[column.to_pylist() for column in batch.columns]):
            if state is None or conv_id != current:
                if state is not None:
                    done.append((current, *finish(state)))
                current, state = conv_id, start()
            add(state, row)
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if state is not None:
        last = (current, *finish(state))
        yield pa.record_batch([pa.array([c], t) for c, t in zip(last, types)], names)


def _audits(turns: DataFrame) -> DataFrame:
    """conv_id, counts and audit of each conversation, from its turns without their texts."""
    def add(state: _Faults, row: list) -> None:
        turn, initial, fault, there = row
        if there:
            state.add(turn, initial, fault)

    def finish(state: _Faults) -> tuple:
        cost, audit = cheapest_edits(bytes(state.kinds))
        return [*state.counts(), cost], audit

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _grouped(batches, _Faults, add, finish, ["conv_id", "counts", "audit"],
                        [pa.int64(), pa.list_(pa.int64()), pa.string()])

    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = (F.when(F.col("blank"), "blank").when(repeat > 1, "duplicate")
             .when(F.col("truncated"), "truncated"))
    return (turns.select("conv_id", *_ORDER, "there",
                         (~F.col("text").rlike(f"[^{_SPACE}]")).alias("blank"),
                         (~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")).alias("truncated"))
            .repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", *_ORDER)
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "there")
            .mapInArrow(judge, "conv_id long, counts array<long>, audit string"))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of (conv_id, turn, role, text), and its repair.

    gaps counts the numbers missing between the first and the last turn; blank, duplicate (role
    and text as in an earlier turn) and truncated (the last character is none of `.!?`) count
    turns by their first fault; illegal counts neighbours whose roles may not follow each other.
    cost and audit are those of the cheapest edits, repaired_sha256 digests the repaired
    `role:text` lines.

    Turns are taken in order of `turn`, null first, equal ones by role and text. A null role or
    text is one space; a null conv_id is a conversation. A conv_id that only `conversations` has
    gets zeros and an empty repair.

    An ordered digest needs one task a conversation. Texts stream through it; only a byte for each
    turn is held.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.substring(text, 1, 64).alias("opening"), F.md5(text).alias("digest"),
                        text.alias("text"), F.lit(True).alias("there"))
    named = rows
    if conversations is not None:
        absent = conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                      F.lit(False).alias("there")).distinct()
        named = rows.unionByName(absent, allowMissingColumns=True)
    audits = _audits(named)

    def add(state: list, row: list) -> None:
        role, text, counts, audit = row
        if audit is not None:
            state += [_Repaired(audit), counts, audit]
        else:
            state[0].add(role, text)

    def finish(state: list) -> tuple:
        return *state[1], state[2], state[0].hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _grouped(batches, list, add, finish,
                        ["conv_id", *_COUNTS, "audit", "repaired_sha256"],
                        [pa.int64()] * 7 + [pa.string()] * 2)

    # A conversation's audit comes before its turns.
    return (rows.drop("there").unionByName(audits, allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
            .select("conv_id", "role", "text", "counts", "audit")
            .mapInArrow(digest, "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
                        + ", audit string, repaired_sha256 string"))
