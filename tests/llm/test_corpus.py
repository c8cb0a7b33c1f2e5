"""Corpus preparation against brute force, exact round trips and planted cases.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentionflow.llm import decontamination, licenses, mixing, page_text, sharding, tokens, toxicity
from mentionflow.llm.repeated_passages import cut_repeats
from mentionflow.llm.similar_texts import set_sums, similar_groups, sketch_links
from mentionflow.llm.similar_vectors import group_vectors
from mentionflow.llm.words import text_bytes, word_hashes, word_starts

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "bcdfgh" for b in ("a", "o", "ine", "ul")] + ["É", "x,", "Naïve"]
    base = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 3, 4, 12, 13, 40, 90, 200)]
    near = [t.split() for t in base[5:] for _ in range(3)]
    for k, words in enumerate(near):
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "changed"
    odd = [None, "", " \t\n ", "a b", base[6] + "\n" + base[7], base[4] * 40, base[5].upper()]
    return [*base, *(" ".join(w) for w in near), *odd, *base]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * k + 2, t, "en", f"s{k % 3}" if k % 5 else None, 0) for k, t in enumerate(texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def roots(ids, links) -> dict:
    up = {i: i for i in ids}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, length, percent):
    sets = {}
    for row in docs.collect():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(row.text)]
        sets[row.doc_id] = {tuple(w[k:k + length]) for k in range(max(len(w) - length + 1, 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, length, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent,size", [(60, 45), (60, 37), (30, 20), (75, 45)])
def test_sets_of_different_size_link_at_low_thresholds(spark, percent, size):
    text = [f"w{k}" for k in range(64)]  # 60 shingles
    df = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:size + 4]))], "doc_id LONG, text STRING")
    assert {r.component_id for r in similar_groups(df, 5, percent).collect()} == {1}


def test_a_quoted_passage_makes_no_candidates(spark):
    passage = " ".join(f"quoted{k}" for k in range(60))
    rows = [(d, passage + " " + " ".join(f"own{d}x{k}" for k in range(140))) for d in range(40)]
    rows.append((40, rows[7][1].replace("own7x70 ", "changed ")))
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    assert [tuple(r) for r in sketch_links(df, set_sums(df, 5, 80), 5, 80).collect()] == [(7, 40)]


def test_repeats_equal_a_scan_in_order(docs):
    first, want = {}, {}
    for row in docs.orderBy("doc_id").collect():
        w, gone = words(row.text), set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), row.doc_id) < row.doc_id:
                gone.update(range(k, k + 13))
        want[row.doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in cut_repeats(docs).collect()} == want


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        rows += [centre * s + rng.standard_normal(16) * e for s, e in ((1, 0), (3, .05), (1, .1), (1, .2), (1, .3))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []]
    data = [(k, v.tolist(), k % 2 if k % 7 else None) for k, v in enumerate(rows * 2)] + [(900 + k, v, 1) for k, v in enumerate(odd)]
    good = [(i, lab, np.array(v) / np.linalg.norm(v)) for i, v, lab in data[:len(rows) * 2] if lab is not None]
    links = [(a[0], b[0]) for a, b in itertools.combinations(good, 2) if a[1] == b[1] and a[2] @ b[2] >= 0.98]
    want = roots([r[0] for r in data], links)
    df = spark.createDataFrame(data, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    got = {r.vec_id: (r.n_links, r.component_id) for r in group_vectors(df).collect()}
    assert links and got == {i: (sum(i in p for p in links), r) for i, r in want.items()}


def test_exact_copies_link_at_cosine_one(spark):
    rows = np.random.default_rng(4).standard_normal((40, 16)).tolist()
    df = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows * 2)], "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    assert {(r.vec_id, r.n_links, r.component_id) for r in group_vectors(df, 1.0).collect()} == {(k, 1, k % 40) for k in range(80)}


def test_tokens_round_trip(docs):
    coder = tokens.TextEncoder(tokens.tokenizer_path())
    start, want = 0, {}
    for row in docs.orderBy("doc_id").collect():
        ids = [*coder.tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        want[row.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = tokens.read_tokens(tokens.write_tokens(docs, tokens.tokenizer_path(), segment_bytes=900))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


@pytest.mark.parametrize("text", ["a  b", "x\n\n\ny  z \n w's", "　a 　 b  c", "don't  <|endoftext|> stop", " \t a \x1c b\x85 c "])
def test_pieces_give_the_ids_of_the_whole_text(text):
    coder = tokens.TextEncoder(tokens.tokenizer_path())
    assert coder.encode(pa.array([text]))[0].tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_end_with_their_text():
    texts = ["x\n\n", "y  ", "", "\n", "Zoé, 3×4.5 ", " \t <|endoftext|>", "a  <|endoftext|>, b", "it's(<|endoftext|>)", "ж!?"]
    coder = tokens.TextEncoder(tokens.tokenizer_path())
    ids, lengths = coder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        coder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_a_word_is_encoded_once_whatever_mark_or_line_end_follows():
    coder = tokens.TextEncoder(tokens.tokenizer_path())
    coder.encode(pa.array(["so words, words. words! words\nwords café; café: café"]))
    assert [piece for piece in coder.known if "words" in piece] == [" words", "\nwords"]
    assert [piece for piece in coder.known if "café" in piece] == [" café"]


def test_blocks_keep_outliers():
    ids = np.array([5] * 9000 + [4_000_000_000] + list(range(20_000)), dtype=np.uint32)
    starts, blocks = tokens.encode_ids(ids)
    assert (tokens.decode_ids(starts.tobytes(), blocks) == ids).all()
    assert (tokens.decode_ids(starts.tobytes(), blocks, 8999, 17_000) == ids[8999:17_000]).all()


def test_seeds_survive_any_two_replaced_words():
    places = [k for k, c in enumerate(decontamination.MASKS[0]) if c == "1"]
    for gone in itertools.combinations(range(13), 2):
        assert any(not {s + p for p in places} & set(gone) for s in range(14 - len(decontamination.MASKS[0])))


def test_leaks_are_found_with_replaced_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    changed = item.replace("four ", "4 ").replace("ten", "10")
    rows = [(1, f"Well, {item.upper()}!"), (2, f"so {changed} it is"), (3, "one two three four five six seven"), (4, None), (5, "")]
    bench = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id LONG, text STRING")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id LONG, text STRING"), bench)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(1, 9, 1), (2, 9, 1)}


def test_short_and_unspaced_items_are_found(spark):
    chinese = "春眠不觉晓处处闻啼鸟夜来风雨声"
    rows = [(1, "So: Who wrote it? who wrote it"), (2, f"abc{chinese}。花落"), (3, "who wrote that"), (4, "it")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    bench = spark.createDataFrame([(7, "Who wrote it?"), (8, chinese), (9, "it"), (10, "")], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 7, 1, 3), (1, 9, 3, 1), (2, 8, 1, 15), (4, 9, 0, 1)}
    # "it" stands in half of the texts, so only the rarer items count as leaked.
    assert {r.doc_id for r in decontamination.drop_leaked(docs, bench, 0.3, always_rare=0).collect()} == {3, 4}


def test_licence_places(spark):
    rows = [(1, "--All rights reserved. ALL RIGHTS, reserved"), (2, "Released under the MIT License."), (3, None),
            (4, "Licensed under CC BY-NC 4.0."), (5, "all rights are reserved by the public")]
    scanned = licenses.template_words(spark.createDataFrame(rows, "doc_id LONG, text STRING"), (*licenses.PHRASES, *licenses.STATEMENTS))
    found = licenses.find_licenses(scanned, (*licenses.PHRASES, *licenses.STATEMENTS))
    assert {(r.doc_id, r.label, r.start) for r in found.collect()} == {
        (1, "reserved", 0), (1, "reserved", 3), (2, "mit", 0), (4, "cc-by", 2), (4, "cc-by-nc", 0)}
    assert {r.doc_id: r.n_words for r in scanned.collect()} == {1: 6, 2: 5, 3: 0, 4: 7, 5: 7}


def test_mix_meets_its_budgets(docs):
    sized = mixing.with_word_count(docs.select("doc_id", "source", "text"))
    rows = mixing.take_to_targets(sized, mixing.source_targets(sized)).collect()
    assert {r.doc_id: r.size for r in rows} == {r.doc_id: len(words(r.text)) for r in docs.collect()}
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) == round(mine[0].target) and all(0 <= r.taken <= 2 * r.size for r in mine)


def test_mix_keeps_documents_without_words(spark):
    rows = [(1, "a", "one two"), (2, "a", None), (3, "b", " "), (4, "c", "x " * 90), (5, "c", "")]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id LONG, source STRING, text STRING"), "")
    times = Counter(r.doc_id for r in mixed.collect())
    assert times[1] == times[2] == 2 and times[3] == 1 and times[5] == 1


def test_shards_are_even_and_gapless(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 16).alias("size"))
    rows = sharding.shard_records(df, "doc_id", 7)[0].collect()
    by = {s: [r for r in rows if r.shard == s] for s in range(7)}
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    sizes = [sum(r.size for r in v) for v in by.values()]
    assert max(sizes) - min(sizes) <= 113
    totals = [(k, 10, 1) for k in range(100)]
    old = sharding.assign(totals, 4)
    new = sharding.assign(totals, 5, old)
    assert all(new[k] in (old[k], 4) for k in new) and 19 <= sum(v == 4 for v in new.values()) <= 21


def test_toxic_passages_are_learned(spark):
    rng = random.Random(5)
    plain = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(900):
        w = rng.choices(plain, k=rng.randrange(30, 120))
        if k % 6 == 0:  # "badword" stands for an insult
            for at in rng.sample(range(len(w)), 3):
                w[at] = "badword,"
        rows.append((k, " ".join(w), int(k % 6 == 0)))
    df = spark.createDataFrame(rows + [(901, None, 0), (902, "", 0)], "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit(df, df.select("doc_id", "toxic").where("doc_id % 4 <> 1"))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.scored(df, model).collect()}
    assert sum(got[k] != bool(t) for k, _, t in rows) <= 9 and not got[901] and not got[902]
    # Made-up clean words whose hashes end in the same 18 bits as that of "badword".
    names = ["badword", *(f"rare{k}" for k in range(2_000_000))]
    data, places = text_bytes(pa.array([" ".join(names)]))
    ends = word_hashes(data, word_starts(data, places)[0]) % np.uint64(1 << 18)
    alike = [names[k] for k in np.flatnonzero(ends == ends[0])[1:4]]
    text = " ".join(w for name in alike for w in (*plain[:20], name))
    clean = spark.createDataFrame([(1, text)], "doc_id LONG, text STRING")
    assert len(alike) == 3 and toxicity.scored(clean, model).first().score < 0.5


def test_segments_equal_their_definition():
    rng = np.random.default_rng(2)

    def define(w, shift=0):
        best = max(((w[a:b].sum(), -(b - a), -a, b) for a in range(len(w)) for b in range(a + 1, len(w) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return define(w[:a], shift) + [(a + shift, b - 1 + shift, best[0])] + define(w[b:], shift + b)

    for _ in range(40):
        w = rng.standard_normal(25) - 0.2
        assert [(a, b) for a, b, _ in toxicity.all_segments(w)] == [(a, b) for a, b, _ in define(w)]


def test_segments_of_a_million_words_take_seconds():
    """Good and bad words in turn leave every good word a segment of its own."""
    w = np.tile([1.0, -1.5], 500_000)
    began = time.monotonic()
    assert len(toxicity.all_segments(w)) == 500_000
    toxicity.all_segments(np.random.default_rng(4).standard_normal(1_000_000))
    assert time.monotonic() - began < 30


def test_page_text_keeps_the_article():
    page = ('<nav><a href="/">Home</a></nav><article><h1>T &amp; t</h1><p>One <b>two</b><br>three<p>Four\n five</article>'
            '<div class="comments"><p>No.</p></div><script>"</article>"</script>')
    by_name = [(1.0, (10, 0.5, 1.0, -1.0))]
    assert page_text.main_text(page, by_name) == "T & t\nOne two three\nFour five"
    assert page_text.main_text(None, by_name) == page_text.main_text("", by_name) == ""


@pytest.mark.parametrize("tag", [
    '<svg viewBox="0 0 1 1"/>', "<object data='x'>", "<svg-icon></svg-icon>", "<select-box>", "<script src='x'/>", "<iframe src='x' />",
    "<svg><title>No</title><path d='M0'></svg>", "<object><p>No<object>No</object></object>", "<noscript>No <b>no</noscript>",
    "<template><p>No</p></template>", "<style>p > b {}</style>", "<select><option>No<option>No</select>"])
def test_page_text_goes_on_after_skipped_elements(tag):
    by_name = [(1.0, (10, 0.5, 1.0, -1.0))]
    page = f"<body><article><p>One</p>{tag}<p>Two</p></article><p>Three</p>"
    assert page_text.main_text(page, by_name) == "One\nTwo\nThree"
    assert page_text.main_text("<p>One</p><script>if (a < b) '<p>No</p>'", by_name) == "One"


def test_page_text_reads_quotes_only_in_values():
    by_name = [(1.0, (10, 0.5, 1.0, -1.0))]
    page = """<p title=it's>One</p><p>It's</p><a href="x"">Two</a><p title = 'a>b' id="c>d">Three</p><p>a < b = "c</p><p title="x>Four</p><a hr"""
    assert page_text.main_text(page, by_name) == "One\nIt's\nTwo\nThree\na < b = \"c\nFour"


def test_page_text_takes_linear_time():
    by_name = [(1.0, (10, 0.5, 1.0, -1.0))]
    began = time.monotonic()
    assert page_text.main_text("<p>One" * 50_000, by_name) == "\n".join(["One"] * 50_000)
    assert page_text.main_text("<div>" * 50_000 + "One", by_name) == "One"
    assert time.monotonic() - began < 30


def made_up_page(k: int, named: bool) -> str:
    """A page with a menu, an advert, an article and comments, whose markup names them or says nothing."""
    rng = random.Random(k)

    def prose(n: int) -> str:
        return " ".join(f"{' '.join(rng.choices(['lorem', 'ipsum', 'dolor', 'sit'], k=8))}." for _ in range(n))

    menu, advert, article, end = (("nav", "div class='ad'", "article", "footer") if named else
                                  ("div class='x2'", "div class='x3'", "div class='x1'", "div class='x4'"))
    links = "".join(f"<li><a href='/{j}'>Topic {j}</a></li>" for j in range(5))
    body = "".join(f"<p>{prose(rng.randint(2, 6))}</p>" for _ in range(rng.randint(3, 8)))
    parts = [(menu, f"<ul>{links}</ul>"), (advert, "Buy now"), (article, f"<h1>Title {k}</h1>{body}"), (end, "Made up")]
    return "<body>" + "".join(f"<{tag}>{inner}</{tag.split()[0]}>" for tag, inner in parts)


def test_page_text_finds_the_article_without_names(spark):
    """Fitted on pages with names, and asked for new pages without any."""
    known = spark.createDataFrame([(k, made_up_page(k, True)) for k in range(60)] + [(60, None), (61, "")], "page_id LONG, html STRING")
    trees = page_text.fit_trees(known)
    for k in range(100, 130):
        paragraphs = re.findall(r"<p>(.*?)</p>", made_up_page(k, True))
        for named in (True, False):
            found = page_text.main_text(made_up_page(k, named), trees).split("\n")
            assert [x for x in found if not x.startswith("Title")] == paragraphs
            assert not named or found[0] == f"Title {k}"


def test_empty_tables(empty):
    assert similar_groups(empty).count() == cut_repeats(empty).count() == 0
    assert tokens.read_tokens(tokens.write_tokens(empty, tokens.tokenizer_path())).count() == 0
    sized = mixing.with_word_count(empty.select("doc_id", "source", "text"))
    assert mixing.take_to_targets(sized, mixing.source_targets(sized)).count() == 0
