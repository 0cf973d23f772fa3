"""Format conversations for training so that a parser recovers every turn exactly.

Grammar of the formatted text, a conversation being any number of turns:

    user        [INST] text [/INST]
    assistant   one space, text, </s>
    any other   <<SYS>>role, a line break, text, <</SYS>>

A turn is rendered plainly and parsed again. If the parser finds anything else than the turn, or
a bare control string inside its text, the control strings in the text are escaped by a
backslash after their first character, and the turn is parsed once more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_BARE = re.compile("|".join(map(re.escape, CONTROL)))
_ANY = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>"
                   r"|<<SYS>>(?P<role>.*?)\n(?P<other>.*?)<</SYS>>", re.DOTALL)


def escape(text: str) -> str:
    return _ANY.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _role_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text stands (start, end).

    Raises ValueError where the text does not follow the grammar.
    """
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        kind = turn.lastgroup
        if _BARE.search(turn[kind]) or kind == "other" and _BARE.search(turn["role"]):
            raise ValueError(f"control string inside the turn at character {at}")
        role = _role_of(unescape(turn["role"])) if kind == "other" else kind
        yield role, unescape(turn[kind]), *turn.span(kind)
        at = turn.end()


def render(role: str, text: str) -> str:
    """One turn, escaped only if it would not be read back as it is."""
    for change in (str, escape):
        body = change(text)
        if role == "user":
            formatted = f"[INST] {body} [/INST]"
        elif role == "assistant":
            formatted = f" {body}</s>"
        else:
            formatted = f"<<SYS>>{change(_role_line(role))}\n{body}<</SYS>>"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise ValueError(f"a turn of role {role!r} cannot be read back")


def format_turns(turns: DataFrame) -> DataFrame:
    """Formatted text of each turn of (conv_id, turn, role, text), as column `formatted`.

    The conversation is the concatenation of its turns in order. A null role or text is empty.
    """
    @F.arrow_udf("string")
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([render(role.as_py() or "", text.as_py() or "")
                         for role, text in zip(roles, texts)], pa.string())

    return turns.select("conv_id", "turn", formatted("role", "text").alias("formatted"))


class _Digest:
    """What is read back from one conversation, a formatted turn at a time."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str) -> None:
        for role, text, *_ in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
            if role == "assistant":
                self.loss.update(text.encode())
                self.loss_chars += len(text)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row a conversation, parsed from the output of `format_turns`.

    n_turns and turns_sha256 are of all turns (role, line break, text, line break); loss_chars
    and loss_sha256 of the text that training learns from, the assistant's, without escapes;
    formatted_chars of the formatted text. Turns are taken in order of turn, null first, equal
    ones by their text. A null conv_id is one conversation.

    A digest needs its turns in order, so a conversation is read by one task; turns stream
    through it, and only the running digests are held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def rows(done):
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        current, state = None, None
        for batch in batches:
            done = []
            for conv, text in zip(batch["conv_id"].to_pylist(), batch["formatted"]):
                if state is None or conv != current:
                    if state:
                        done.append((current, *state.row()))
                    current, state = conv, _Digest()
                state.add(text.as_py())
            if done:
                yield rows(done)
        if state:
            yield rows([(current, *state.row())])

    return (formatted.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "formatted")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long"))
