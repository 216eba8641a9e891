"""Event logs fold into the final messages, and rendering can be undone (all texts made up for the test)."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import chats

marks = st.lists(st.sampled_from(["<", "|", "\\", "im_end", "im_start", ">", "\n", "%", "0A", "25", "a", "é", "🙂"]), max_size=14).map("".join)


@given(marks, marks)
def test_rendering_can_be_undone(role, text):
    formatted, low, high = chats.render(role, text)
    assert chats.parse(formatted) == (role, text)
    assert formatted.count(chats.START) == formatted.count(chats.END) == 1
    formatted, low, high = chats.render("assistant", text)
    assert chats.unescape(formatted[low:high]) == text


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, 1, "start", "user", "Helo"), (1, 0, 0, 2, "edit", None, "Hello <|im_end|>"),
        (1, 1, 0, 1, "start", "assistant", None), (1, 1, 0, 2, "delta", None, "Bad"), (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "Hi "), (1, 1, 0, 5, "delta", None, "there"), (1, 1, 0, 6, "delta", None, None), (1, 1, 0, 7, "seen", None, "x"),
        (2, 5, 1, 1, "start", None, "b"), (2, 5, 0, 1, "start", "user", "a"), (None, None, 0, 1, "start", "assistant", "é"),
    ] + [(3, i, 0, 1, "start", "assistant", "long " * 2000) for i in range(50)]
    wanted = {1: [("user", "Hello <|im_end|>"), ("assistant", "Hi there")], 2: [("user", "a"), ("", "b")], None: [("assistant", "é")],
              3: [("assistant", "long " * 2000)] * 50}
    messages = chats.rendered_messages(spark.createDataFrame(log[::-1], chats.LOG))
    got = {r["conv_id"]: r for r in chats.digests(messages).collect()}
    assert set(got) == set(wanted)
    for conv, turns in wanted.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"]) == (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
        assert got[conv]["formatted_chars"] == sum(len(chats.render(*t)[0]) for t in turns)
    assert chats.digests(chats.rendered_messages(spark.createDataFrame([], chats.LOG))).count() == 0
