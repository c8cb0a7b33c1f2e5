"""Lexicon-and-rules sentiment: each rule against a plain-Python model of the rules.

The lexicon and texts here are made up for the test.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mentionflow.operators import sentiment as s

LEXICON = [("good", 2.0), ("bad", -2.5), ("great", 3.1), ("awful", -3.0), ("ok", 0.9),
           ("good", 1.0),      # listed twice: the mean is used
           ("Sad", -1.0),      # not lower case: never matches
           (":)", 2.0)]

PUNCT = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def model_lexicon() -> dict[str, float]:
    sums: dict[str, list[float]] = {}
    for token, valence in LEXICON:
        if token == token.lower():
            sums.setdefault(token, []).append(valence)
    return {t: sum(v) / len(v) for t, v in sums.items()}


def is_upper(t: str) -> bool:
    return t == t.upper() and t != t.lower()


def tokens(text: str) -> list[str]:
    out = []
    for t in re.split(r"\s+", text):
        if not t:
            continue
        stripped = re.sub(f"^[{PUNCT}]+|[{PUNCT}]+$", "", t)
        t = stripped if len(stripped) > 2 else t
        if len(t) > 1:
            out.append(t)
    return out


def model_score(text: str | None) -> Decimal:
    lex = model_lexicon()
    text = text or ""
    toks = tokens(text)
    caps = sum(map(is_upper, toks))
    caps_text = 0 < caps < len(toks)
    lowered = [t.lower() for t in toks]
    but = lowered.index("but") + 1 if "but" in lowered else 0
    degree_words = set(s.BOOSTERS_UP) | set(s.BOOSTERS_DOWN)
    x = 0.0
    hit = False
    for i, tok in enumerate(toks):
        lw = tok.lower()
        if lw in degree_words or lw not in lex:
            continue
        hit = True
        v = lex[lw]
        if is_upper(tok) and caps_text:
            v = v + s.CAPS_BOOST if v > 0 else v - s.CAPS_BOOST
        for n, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - n < 0 or toks[i - n].lower() in lex:
                continue
            prev = toks[i - n]
            base = s.BOOST if prev.lower() in s.BOOSTERS_UP else -s.BOOST if prev.lower() in s.BOOSTERS_DOWN else 0.0
            boost = -base if v < 0 else base
            if caps_text and is_upper(prev) and base != 0:
                boost += s.CAPS_BOOST if v > 0 else -s.CAPS_BOOST
            v = v + boost * scale
            if prev.lower() in s.NEGATIONS or "n't" in prev.lower():
                v = v * s.NEGATION_SCALAR
        if i > 2 and lowered[i - 3] not in lex:
            v -= s.BOOST * sum(" ".join(lowered[j:j + 2]) in ("kind of", "sort of", "just enough") for j in (i - 3, i - 2))
        if but > 0 and i + 1 < but:
            v *= s.BUT_BEFORE
        elif but > 0 and i + 1 > but:
            v *= s.BUT_AFTER
        x += v
    if not hit:
        return Decimal("0.0000")
    excl = min(text.count("!"), 4) * s.EXCLAIM_BOOST
    q = text.count("?")
    ques = s.QUESTION_CAP if q > 3 else q * s.QUESTION_BOOST if q > 1 else 0.0
    total = x + (excl + ques) if x > 0 else x - (excl + ques) if x < 0 else x
    compound = max(-1.0, min(1.0, total / math.sqrt(total * total + s.NORMALISE_ALPHA)))
    return Decimal(repr(compound)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


CASES = {
    "plain": "a good day",
    "unknown_words_only": "nothing here matches",
    "empty": "",
    "null": None,
    "duplicate_entry_mean": "good",
    "capitalised_entry_ignored": "so sad",
    "emoticon": "fine :)",
    "punctuation_stripped": "(good), 'bad'!",
    "short_token_kept": "ok.",
    "caps_word": "this is GOOD news",
    "all_caps_text": "THIS IS GOOD NEWS",
    "booster_near": "very good",
    "booster_far": "very much more good",
    "dampener": "slightly bad",
    "dampening_phrase": "it is kind of good",
    "dampening_phrase_far": "was Sort of a so good",
    "dampening_phrase_at_start": "kind of good",
    "dampening_phrase_after_lexicon_word": "bad kind of good",
    "caps_booster": "it is VERY good",
    "negation": "not good",
    "negation_far": "never was it good",
    "contraction": "isn't bad",
    "but_rule": "good but awful",
    "but_after_only": "but great",
    "exclaim": "good!!",
    "exclaim_cap": "good!!!!!!",
    "question_two": "good??",
    "question_many": "bad?????",
    "question_one": "good?",
    "lexicon_word_before_not_boost": "good very good",
    "mixed": "The OK plan is not BAD but the GREAT rally was slightly awful!",
}


@pytest.fixture(scope="module", params=["broadcast", "shuffled"])
def scores(spark, request):
    """Scores with the lexicon broadcast, and with it over the limit (shuffle joins)."""
    texts = spark.createDataFrame([(k, v) for k, v in CASES.items()], "key string, text string")
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double")
    limit = s.DEFAULT_BROADCAST_ROWS if request.param == "broadcast" else 0
    out = s.score_texts(texts, ["key"], "text", lexicon, max_broadcast_rows=limit)
    return {r["key"]: r["sentiment_score"] for r in out.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_rule(scores, case):
    assert scores[case] == model_score(CASES[case])


def test_one_score_per_text_in_range(scores):
    assert set(scores) == set(CASES)
    assert all(Decimal(-1) <= v <= Decimal(1) for v in scores.values())


def test_rules_move_scores_the_right_way(scores):
    assert scores["plain"] > 0 and scores["negation"] < 0
    assert scores["booster_near"] > scores["plain"] > 0
    assert scores["dampener"] > model_score("bad")
    assert 0 < scores["dampening_phrase"] < scores["plain"]
    assert scores["exclaim"] > model_score("good")
    assert scores["caps_word"] > model_score("this is good news")
    assert scores["unknown_words_only"] == scores["empty"] == scores["null"] == 0
