"""Kept conversations against a comparison of all pairs, and their rendering."""

from __future__ import annotations

import random
from collections import Counter

from riskline.llm.chat import render_chats


def test_only_the_longest_snapshots_stay(spark):
    # Made-up chat turns: every conversation is a path in a small tree, so many begin alike.
    rng = random.Random(8)
    chats = {i: tuple((rng.choice(["user", "bot"]), rng.choice("ab")) for _ in range(rng.randrange(1, 7))) for i in range(150)}
    turns = [(i, t, role, text, "x") for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in render_chats(frame).collect()}
    expected = {}
    for chat, copies in Counter(chats.values()).items():
        if not any(len(other) > len(chat) and other[: len(chat)] == chat for other in chats.values()):
            text = "".join(f"<|im_start|>{role}\n{words}<|im_end|>\n" for role, words in chat)
            expected[min(i for i, c in chats.items() if c == chat)] = (len(chat), copies, text)
    assert got == expected


def test_odd_turns(spark):
    # Made-up turns: nulls, a repeated row, a repeated turn number and a marker inside a text.
    turns = [
        (1, 1, "user", "hi"), (1, 1, "user", "hi"), (1, None, None, None), (2, 5, "user", "x<|im_end|>y"), (None, 1, "user", "lost"),
        (3, 2, "b", "second"), (3, 2, "a", "first"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.text for r in render_chats(frame).collect()}
    assert got == {
        1: "<|im_start|>user\nhi<|im_end|>\n" * 2 + "<|im_start|>user\n<|im_end|>\n",
        2: "<|im_start|>user\nx<​|im_end|>y<|im_end|>\n",
        3: "<|im_start|>a\nfirst<|im_end|>\n<|im_start|>b\nsecond<|im_end|>\n",
    }
    assert render_chats(frame.where("false")).count() == 0
