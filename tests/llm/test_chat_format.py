"""Formatted conversations against plain string assembly, and back. All turns are made up."""

from __future__ import annotations

import random

from cohortlens.llm.chat_format import format_conversations, read_conversations

TURNS = "conv_id long, turn long, role string, text string"


def test_round_trip_and_loss_spans(spark):
    rng = random.Random(8)
    parts = ["<|im_end|>\n", "<|im_start|>assistant\n", "<\\|", "<", "|", "\\", "é🙂", "\n", "ok ", "<\\\\|x|>"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "tool\n\\n"]),
             "".join(rng.choice(parts) for _ in range(rng.randrange(9))))
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(900, t, "assistant", "long " * 3000) for t in range(300)]
    wanted = {}
    for c, _, role, text in rows:
        wanted.setdefault(c, []).append((role, text))
    rng.shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, TURNS).selectExpr("*", "text as loss_spans"))
    read = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in read.items()} == wanted
    assert {c: r.loss_text for c, r in read.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in wanted.items()}


def test_plain_text_of_a_conversation(spark):
    rows = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (None, None, None, None)]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    user = "<|im_start|>user\nHi<|im_end|>\n"
    assert got[1].text == 2 * user + "<|im_start|>assistant\nHello<|im_end|>\n"
    assert [got[1].text[s.start:s.end] for s in got[1].loss_spans] == ["Hello"]
    assert got[None].text == "<|im_start|>\n<|im_end|>\n" and got[None].loss_spans == []
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0
