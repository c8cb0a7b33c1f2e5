"""Token alignment against plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionflow.llm.token_alignment import align, align_tokenizers, byte_level_tokens, piece_bytes
from mentionflow.llm.tokens import tokenizer_path

TEXTS = ["the cat sat", "the cat sat", " leading", "  two  blanks  ", "tab\t\n new\r\n line ", "", None, " ", " x 　 y",
         "naïve café 👍🏽 déjà", "汉字没有空格" * 50, "<|endoftext|> <s> </s> <unk>", "a ▁ b", "ctrl \x00\x01 \x7f", "don't stop  ",
         "x" * 3000, "word " * 5000, "foo\n\n bar", "ﬁ ligature ½", "antidisestablishmentarianism 12345 67 8.9"]


def test_merge_in_pieces_equals_comparing_all_tokens():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n}) for _ in "ab")
        spans_a, spans_b = list(zip([0, *a], a)), list(zip([0, *b], b))
        pairs = [(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if max(s, t) < min(e, f)]
        common = sorted({*a} & {*b})
        left, right, groups_a, groups_b = align(np.array(a), np.array(b), work=rng.choice([1, 2, 5, 1000]))
        assert list(zip(left.tolist(), right.tolist())) == pairs
        assert groups_a.tolist() == np.searchsorted(common, a).tolist()
        assert groups_b.tolist() == np.searchsorted(common, b).tolist()


def expected(texts: list[str | None]) -> list[tuple]:
    """Whole texts encoded at once, all tokens of a text compared, and pairs counted over all texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    one.encode_special_tokens = True
    bytes_a = byte_level_tokens(one.get_vocab())
    rows = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        tokens_a, tokens_b = [bytes_a[k] for k in a], [piece_bytes(two.id_to_piece(k)) for k in b]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == f" {text}".encode():
            rows.append((0, 0, 0, [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in tokens_a]).tolist(), np.cumsum([len(t) for t in tokens_b]).tolist()
        links, groups, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            i2, j2 = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            links += [(a[x], b[y]) for x in range(i, i2) for y in range(j, j2)
                      if max(ends_a[x] - len(tokens_a[x]), ends_b[y] - len(tokens_b[y])) < min(ends_a[x], ends_b[y])]
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for r in rows for pair in set(r[3]))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    return [(k, n_a, n_b, n, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), digest)
            for k, (n_a, n_b, n, links, digest) in enumerate(rows)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
@pytest.mark.parametrize("block_bytes", [200, 8 << 20])
def test_alignment_equals_plain_python(spark, block_bytes):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id LONG, text STRING").repartition(3)
    files = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    clashing = rows.withColumns({"block": F.lit("x"), "pair": F.lit("y")})
    got = align_tokenizers(clashing, *files, block_bytes=block_bytes)
    assert sorted(tuple(r) for r in got.collect()) == expected(TEXTS)
    assert align_tokenizers(rows.limit(0), *files).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_alignment_of_stored_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").limit(60)
    texts = [r["text"] for r in docs.select("text").collect()]
    numbered = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    got = align_tokenizers(numbered, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    assert sorted(tuple(r) for r in got.collect()) == expected(texts)
