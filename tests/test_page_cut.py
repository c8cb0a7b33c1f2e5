"""The page cut as a fixed point equals taking items one at a time in arrival order."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from mentionflow.operators.dedup import cut_pages

T0 = dt.datetime(2026, 9, 1)
SCHEMA = ("target string, topic string, partition int, offset bigint, timestamp timestamp, "
          "pos int, url string, static_fail boolean, static_reason string")


def sequential(records):
    """records: list of (offset, [(url, static_fail)]), in arrival order."""
    seen, kept = set(), set()
    for offset, page in records:
        for pos, (url, fail) in enumerate(page):
            if fail or (url is not None and url in seen):
                break
            if url is not None:
                seen.add(url)
            kept.add((offset, pos))
    return kept


def spark_cut(spark, records):
    rows = [("news_mentions", "NYTimes", 0, offset, T0 + dt.timedelta(minutes=offset), pos, url, fail,
             "bad_item" if fail else None)
            for offset, page in records for pos, (url, fail) in enumerate(page)]
    out = cut_pages(spark.createDataFrame(rows, SCHEMA)).where("kept").select("offset", "pos")
    return {(r["offset"], r["pos"]) for r in out.collect()}


def test_a_long_chain_of_pages(spark):
    # Page k repeats the URL that page k - 1 ends with, so each page's fate
    # depends on the one before it, back to a first page that fails at once.
    records = [(0, [("x", True), ("u0", False)])]
    for k in range(1, 12):
        records.append((k, [(f"u{k - 1}", False), (f"u{k}", False)]))
    assert spark_cut(spark, records) == sequential(records)


pages = st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.booleans()),
                          min_size=1, max_size=4), min_size=1, max_size=6)


@settings(max_examples=12, deadline=None)
@given(pages)
def test_random_pages(spark, page_list):
    records = list(enumerate(page_list))
    assert spark_cut(spark, records) == sequential(records)
