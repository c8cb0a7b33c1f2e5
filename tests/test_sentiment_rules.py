"""Rule-based scores against plain Python, on stored texts and on made-up ones for each rule."""

from __future__ import annotations

import math
import string

import pytest

from mentionflow.operators.sentiment_rules import score_by_rules
from mentionflow.plans.ingest_reports import sentiment_rules_report
from tests.conftest import data_root
from tests.consumer_model import rows

WORDS = [("good", "valence", 2.0), ("bad", "valence", -2.5), ("very", "degree", 0.3), ("hardly", "degree", -0.3),
         ("not", "negation", -0.74), ("isn't", "negation", -0.5), ("été", "valence", 1.0)]
TEXTS = [None, "", "good", "GOOD", "GOOD day", "(good)!!", "bad?? a", "bad ??? !!!!!!", "what???? bad", "very good", "VERY x hardly bad",
         "not very good", "very not good", "isn't it so good", "good but bad", "BUT good, but bad but good", "good bad bad good",
         "not a b good", "ÉTÉ été", "very very very good", "-- !!! ??", "good \tbad\nday", "not not bad"]


def plain_score(text: str | None, words: dict[str, tuple[str, float]]) -> float:
    def capitals(word):
        return any(c.isupper() for c in word) and not any(c.islower() for c in word)

    def grow(v, by):
        return v - by if v < 0 else v + by

    text = text or ""
    found = [w for w in (t.strip(string.punctuation) for t in text.split()) if len(w) > 1]
    lower = [w.lower() for w in found]
    but = lower.index("but") if "but" in lower else None
    x = 0.0
    for k, word in enumerate(found):
        kind, v = words.get(lower[k], (None, 0.0))
        if kind != "valence":
            continue
        if capitals(word) and not all(map(capitals, found)):
            v = grow(v, 0.733)
        for n, scale in ((1, 1), (2, 0.95), (3, 0.9)):
            kind, value = words.get(lower[k - n], (None, 0.0)) if k >= n else (None, 0.0)
            v = grow(v, value * scale) if kind == "degree" else v * value if kind == "negation" else v
        x += v * (1 if but is None or k == but else 0.5 if k < but else 1.5)
    if abs(x) < 1e-9:
        return 0.0
    x = grow(x, 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96))
    return x / math.sqrt(x * x + 15)


def test_each_rule(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "id LONG, text STRING")
    table = spark.createDataFrame(WORDS, "token STRING, kind STRING, value DOUBLE")
    got = {r.id: float(r.score) for r in score_by_rules(texts, ["id"], "text", table).collect()}
    want = {k: plain_score(t, {w: (kind, v) for w, kind, v in WORDS}) for k, t in enumerate(TEXTS)}
    assert got == {k: pytest.approx(v, abs=5.1e-5) for k, v in want.items()}


def test_stored_texts(spark):
    folder = str(data_root() / "odd")
    words = {r["token"]: (r["kind"], r["value"]) for r in rows(folder, "sentiment_words")}
    want = {("news_mentions", r["id"]): r["headline"] for r in rows(folder, "news_mentions")}
    want |= {("social_mentions", r["id"]): f'{r["title"] or ""}. {r["content"] or ""}' for r in rows(folder, "social_mentions")}
    got = {(r.target, r.id): float(r.score) for r in sentiment_rules_report(spark, folder).collect()}
    assert got == {k: pytest.approx(plain_score(t, words), abs=5.1e-5) for k, t in want.items()}


def test_whole_text_is_read_once_not_for_each_word(spark):
    """What holds for a text is found before its words become rows; else the time grows with the square of its length."""
    texts = spark.createDataFrame([(1, "GOOD but bad")], "id INT, text STRING")
    words = spark.createDataFrame([("good", "valence", 1.9)], "token STRING, kind STRING, value DOUBLE")
    plan = score_by_rules(texts, ["id"], "text", words)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    for step in ("exists(", "array_position("):
        assert step not in above and step in below
