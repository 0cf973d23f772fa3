"""Round trips of formatted conversations."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from gamelens.llm import chat

# Made up: texts assembled from control strings and their parts.
PARTS = st.lists(st.sampled_from([*chat.CONTROL, "<", "\\", "[", "INST]", "/s>", "s>", " ", "\n",
                                  "a", "<\\/s>", "[\\\\INST]"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(turns=st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), PARTS),
                                PARTS), max_size=4))
def test_conversations_are_read_back_exactly(turns):
    formatted = "".join(chat.render(role, text) for role, text in turns)
    assert [turn[:2] for turn in chat.parse(formatted)] == turns


def test_plain_text_is_not_escaped():
    assert chat.render("user", "a \\ b <x>") == "[INST] a \\ b <x> [/INST]"


def test_digests_of_odd_conversations(spark):
    # Made-up turns: nulls, out of order, a control string, a conversation without an id.
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", None), (2, None, None, "x"),
            (None, 0, "assistant", "é"), (1, 2, "assistant", "no")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    assert set(found) == {1, 2, None}
    whole = "user\n\nassistant\nyes </s>\nassistant\nno\n"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"yes </s>no").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[None].loss_chars) == (3, 10, 1)
    assert chat.read_back(chat.format_turns(frame.limit(0))).count() == 0
