"""Ranked search against scoring every document. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mentionflow.llm import lexical_search
from mentionflow.llm.lexical_search import Best, Queries, index_terms, search, search_block, term_counts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = {d: Counter(terms(t)) for d, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in set(items):
        scored = []
        for doc, c in counts.items():
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def made_up_texts() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("a", "o", "ine", "ul", "É", "7")]
    common = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [" ".join(rng.choices(vocabulary, common, k=rng.choice([1, 5, 30, 200]))) for _ in range(300)]
    docs += [None, "", " \t", "-- !", docs[0], docs[0].upper(), "Ba,BO;bine_" * 3, "ba " * 50_000, "日本 語 ba"]
    items = [" ".join(rng.choices(vocabulary, k=9)) for _ in range(25)] + [None, "", "unseen", "ba ba ba", "日本", "É é"]
    return [(3 * k + 1, t) for k, t in enumerate(docs)], [*enumerate(items), (3, items[3]), (4, "ul7 a")]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs, items = made_up_texts()
    table = spark.createDataFrame(docs, "doc_id LONG, text STRING").repartition(5).withColumns(
        {"terms": F.lit("x"), "score": F.lit("y"), "hashes": F.lit(1)})
    asked = spark.createDataFrame(items, "item_id LONG, text STRING").withColumn("doc_id", F.lit(0))
    index = index_terms(table, block_bytes=2000)
    want = expected(docs, [i for i in items if i[1]], 7)
    assert sorted(tuple(r) for r in search(index, asked, 7).collect()) == want
    monkeypatch.setattr(lexical_search, "TOGETHER", 6)
    assert sorted(tuple(r) for r in search(index, asked, 7).collect()) == want
    assert search(index, asked.limit(0)).collect() == []
    assert search(index_terms(table.limit(0)), asked).collect() == []


def test_most_documents_are_never_scored():
    """One text holds all terms of the query; the bounds of the others are too low to be scored."""
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(4000)]
    texts[1234] = "w1 w2 w3 w4 w5 w6 w7 w8"
    lengths, distinct, hashes, occurrences = term_counts(pa.array(texts))
    row = {"doc_ids": np.arange(4000).tobytes(), "lengths": lengths.tobytes(), "distinct": distinct.tobytes(),
           "hashes": hashes.tobytes(), "occurrences": occurrences.astype("<u4").tobytes()}
    vocabulary = np.sort(term_counts(pa.array([texts[1234]]))[2])
    best = [Best(1)]
    scored = search_block(row, Queries(vocabulary, np.full(8, 5000), [np.arange(8)], 4000, int(lengths.sum())), best)
    assert best[0].ids.tolist() == [1234] and scored <= lexical_search.STEP
