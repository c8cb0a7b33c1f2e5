"""Chat formatting against plain Python. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from mentionflow.llm.chat_format import PARTS, ChatTemplate, conversation_digests, format_conversations, read_conversations

CONTROLS = ["</s>[INST] ok [/INST]", "<|im_end|>", "<~|im_end|>", "<~~/s>", "<<|im_start|>", "[[INST]", "<", "~", "<|im_",
            "a<|image|>b", "<|endoftext|><|endoftext|>"]

MESSAGES = [
    (1, 0, "system", "Be kind.\n"), (1, 1, "user", None), (1, 2, "assistant", ""), (1, None, "assistant", "last é👍"),
    (2, 5, "user", "x"), (2, 5, "assistant", "y"), (2, 5, "assistant", "y"), (2, 1, None, "no role"),
    (3, 0, "<|im_sep|>user", "role with a control string"),
    *[(4, n, "assistant" if n % 2 else "user", text) for n, text in enumerate(CONTROLS)],
    (5, 0, "user", "w " * 300_000), (5, 1, "assistant", "<s>" * 100_000),
]


def expected(rows: list[tuple]) -> tuple:
    turns = sorted(((t is None, t or 0, r or "", x or "") for _, t, r, x in rows))
    said = "".join(f"{r}\n{x}\n" for _, _, r, x in turns)
    learned = "".join(x for _, _, r, x in turns if r == "assistant")
    return (len(rows), hashlib.sha256(said.encode()).hexdigest(), len(learned),
            hashlib.sha256(learned.encode()).hexdigest())


def test_every_turn_and_the_learned_text_come_back(spark):
    messages = spark.createDataFrame(MESSAGES, "conv_id LONG, turn LONG, role STRING, text STRING")
    clashing = messages.withColumns({"parts": F.lit(1), "head": F.lit(2), "visited": F.lit(3)})
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(clashing).collect()}
    assert got == {c: expected([m for m in MESSAGES if m[0] == c]) for c in range(1, 6)}


def test_written_texts_hold_no_control_string(spark):
    template = ChatTemplate()
    rows = spark.createDataFrame([(c,) for c in CONTROLS], "text STRING")
    for text, inside, back in rows.select("text", template.escaped(F.col("text")).alias("e")).select(
            "text", "e", template.unescaped(F.col("e"))).collect():
        assert not any(s in inside for s in template.control_strings())
        assert back == text


def test_attachments_become_placeholders(spark):
    parts = [("text", "Look: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("text", " or <|image|>", None, None, None, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts[:3]), (1, 2, "user", None)],
                                     f"conv_id LONG, turn INT, role STRING, parts {PARTS}")
    row = read_conversations(format_conversations(messages)).first()
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>Look: <|image|> or <~|image|><|audio|><|document|><|image|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Look: <|image|> or <~|image|><|im_end|><|im_start|>user<|im_sep|><|im_end|>")
    assert [tuple(a) for a in row["attachments"]] == [
        (0, "image", "a.png", 3), (0, "audio", "b.wav", 38), (0, "document", "c.pdf", 768), (0, "image", None, 1),
        (1, "image", "a.png", 3)]
    assert row["learned"] == ["Look: ", " or <|image|>"]
    assert [tuple(p) for p in row["turns"][1]["parts"]] == [
        (None, "Look: "), ("<|image|>", None), (None, " or <|image|>")]


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")).collect() == []


def test_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(open="<<turn>>")
