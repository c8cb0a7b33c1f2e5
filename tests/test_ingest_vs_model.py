"""Each ingest stage equals the item-by-item consumer model on the test tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import ingest_reports as ir
from tests.conftest import data_root
from tests.consumer_model import Consumer, form_encode, local_time, micros, rows

FOLDERS = ["odd", "sf0.01"]
PREFIX = "https://forum.example"


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def every(folder):
    return Consumer(folder, PREFIX, subscribe=False)


@pytest.fixture(scope="module")
def subscribed(folder):
    return Consumer(folder, PREFIX, subscribe=True)


def collect(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_decode_messages(spark, folder, every):
    got = collect(ir.decode_messages_report(spark, folder), "topic", "partition", "offset", "status", "is_object")
    want = sorted(((k[0], k[1], k[2], s, o) for k, (s, o, _) in every.decoded.items()), key=repr)
    assert got == want


def test_explode_items(spark, folder, every):
    got = collect(ir.explode_items_report(spark, folder),
                  "topic", "partition", "offset", "pos", "has_currency", "crypto_id")
    want = sorted((it.key + (it.has_currency, it.crypto_id) for it in every.items), key=repr)
    assert got == want


@pytest.mark.parametrize("topic,report", [("NYTimes", ir.normalize_nyt_report),
                                          ("TheGuardian", ir.normalize_guardian_report)])
def test_normalize_news(spark, folder, every, topic, report):
    cols = ["article_id", "url", "headline", "content", "author", "published_text", "scored_text"]
    got = collect(report(spark, folder), "topic", "partition", "offset", "pos", "crypto_id", *cols)
    want = sorted((it.key + (it.crypto_id,) + tuple(it.mapped[c] for c in cols)
                   for it in every.items if it.topic == topic and every.handled(it)), key=repr)
    assert got == want


def test_normalize_reddit(spark, folder, every):
    cols = ["post_id", "subreddit", "url", "title", "content", "score", "comment_count", "author",
            "scored_text"]
    got = collect(ir.normalize_reddit_report(spark, folder).withColumn("_us", F.unix_micros("created_at")),
                  "topic", "partition", "offset", "pos", "crypto_id", *cols, "_us", "is_post")
    want = sorted((it.key + (it.crypto_id,) + tuple(it.mapped[c] for c in cols)
                   + (micros(it.mapped["created_at"]), True)
                   for it in every.items if it.topic == "Reddit" and every.handled(it)), key=repr)
    assert got == want


def test_validate_news_rows(spark, folder, every):
    df = ir.validate_news_rows_report(spark, folder).select(
        "topic", "partition", "offset", "pos", "reason",
        F.unix_micros("published_date").alias("p"), F.unix_micros("fetch_date").alias("f"))
    got = collect(df, *df.columns)
    want = []
    for it in every.items:
        if it.target == "news_mentions" and every.handled(it):
            published = local_time(it.mapped["published_text"])
            want.append(it.key + (it.reason, micros(published), micros(it.timestamp)))
    assert got == sorted(want, key=repr)


def test_validate_social_rows(spark, folder, every):
    got = collect(ir.validate_social_rows_report(spark, folder), "topic", "partition", "offset", "pos", "reason")
    want = sorted((it.key + (it.reason,) for it in every.items
                   if it.target == "social_mentions" and every.handled(it)), key=repr)
    assert got == want


def test_check_asset_fk(spark, folder, every):
    got = collect(ir.check_asset_fk_report(spark, folder), "topic", "partition", "offset", "pos", "known")
    want = sorted((it.key + (it.known,) for it in every.items), key=repr)
    assert got == want


@pytest.mark.parametrize("target,report", [("news_mentions", ir.dedup_news_urls_report),
                                           ("social_mentions", ir.dedup_social_urls_report)])
def test_dedup_urls(spark, folder, every, target, report):
    got = collect(report(spark, folder), "topic", "partition", "offset", "pos", "crypto_id", "url")
    want = sorted((it.key + (it.crypto_id, it.url) for it in every.dedup(target)), key=repr)
    assert got == want
    urls = [r[-1] for r in got if r[-1] is not None]
    assert len(urls) == len(set(urls))


def test_cut_page_at_first_error(spark, folder, every):
    got = collect(ir.cut_page_at_first_error_report(spark, folder),
                  "topic", "partition", "offset", "pos", "target", "url")
    kept, _ = every.cut()
    assert got == sorted((it.key + (it.target, it.url) for it in kept), key=repr)


def test_ingest_rejects(spark, folder, subscribed):
    got = collect(ir.ingest_rejects_report(spark, folder), "topic", "partition", "offset", "pos", "reason")
    _, rejected = subscribed.cut()
    want = dict(subscribed.record_rejects())
    want.update(rejected)
    assert got == sorted((k + (v,) for k, v in want.items()), key=repr)


def test_reject_summary_counts(spark, folder, subscribed):
    got = collect(ir.ingest_reject_summary_report(spark, folder), "topic", "reason", "n", "records")
    _, rejected = subscribed.cut()
    every_reject = dict(subscribed.record_rejects())
    every_reject.update(rejected)
    n, recs = defaultdict(int), defaultdict(set)
    for key, reason in every_reject.items():
        n[(key[0], reason)] += 1
        recs[(key[0], reason)].add(key[:3])
    assert got == sorted((k + (n[k], len(recs[k])) for k in n), key=repr)


@pytest.mark.parametrize("target,report,key_col", [
    ("news_mentions", ir.ingest_news_report, "article_id"),
    ("social_mentions", ir.ingest_social_report, "post_id")])
def test_ingest_rows(spark, folder, subscribed, target, report, key_col):
    df = report(spark, folder).cache()
    got = collect(df.withColumn("f", F.unix_micros("fetch_date")), "url", key_col, "crypto_id", "f")
    kept, _ = subscribed.cut()
    mine = [it for it in kept if it.target == target]
    want = sorted(((it.url, it.mapped[key_col], it.crypto_id, micros(it.timestamp)) for it in mine), key=repr)
    assert got == want
    # Ids are new, unique and increase in arrival order.
    ids = dict(collect(df.withColumn("f", F.unix_micros("fetch_date")), "url", "id"))
    ordered = [ids[it.url] for it in mine if it.url is not None]
    assert ordered == sorted(ordered) and len(set(ordered)) == len(ordered)
    assert df.where(F.col("id") <= subscribed.max_id[target]).count() == 0
    assert df.select(F.min("sentiment_score") >= -1, F.max("sentiment_score") <= 1).first() in [(True, True), (None, None)]


@pytest.mark.parametrize("strict,lenient", [(ir.ingest_news_report, ir.ingest_news_lenient_report),
                                            (ir.ingest_social_report, ir.ingest_social_lenient_report)])
def test_lenient_keeps_every_strict_url(spark, folder, strict, lenient):
    """Every URL the page-cut ingest stores is stored leniently too, and NULL-URL rows alike.

    The rows themselves can differ: when the page cut drops the first copy of
    a URL (after an earlier failure in its page), it stores a later copy, while
    the lenient ingest keeps the first one.
    """
    s = strict(spark, folder).select("url", "crypto_id", "fetch_date")
    lz = lenient(spark, folder).select("url", "crypto_id", "fetch_date")
    assert s.select("url").where(F.col("url").isNotNull()).exceptAll(
        lz.select("url").where(F.col("url").isNotNull())).count() == 0
    assert s.where(F.col("url").isNull()).exceptAll(lz.where(F.col("url").isNull())).count() == 0
    urls = lz.where(F.col("url").isNotNull()).groupBy("url").count().where("count > 1").count()
    assert urls == 0


def test_committed_offsets(spark, folder, subscribed):
    got = collect(ir.committed_offsets_report(spark, folder), "topic", "partition", "next_offset")
    top = {}
    for r in subscribed.records:
        k = (r["topic"], r["partition"])
        top[k] = max(top.get(k, -1), r["offset"])
    assert got == sorted((k + (v + 1,) for k, v in top.items()), key=repr)


def test_subscribe_topics(spark, folder, subscribed):
    got = collect(ir.subscribe_topics_report(spark, folder), "topic", "partition", "offset")
    assert got == sorted(((r["topic"], r["partition"], r["offset"]) for r in subscribed.records), key=repr)


def test_asset_catalog_and_requests(spark, folder):
    entries = rows(folder, "crawl_assets")[0]["cryptocurrencies"] or []
    got = collect(ir.asset_catalog_report(spark, folder), "pos", "id", "name", "symbol")
    assert got == sorted(((i, e["id"], e["name"], e["symbol"]) for i, e in enumerate(entries)), key=repr)
    got = collect(ir.crawl_requests_report(spark, folder), "topic", "pos", "crypto_id", "request_url")
    want = [(s["name"], i, e["id"], None if e["name"] is None else f"{s['url']}&q={form_encode(e['name'])}")
            for s in rows(folder, "crawl_sources") for i, e in enumerate(entries)]
    assert got == sorted(want, key=repr)


def test_crawl_publish(spark, folder):
    entries = rows(folder, "crawl_assets")[0]["cryptocurrencies"] or []
    requests = defaultdict(list)
    for s in rows(folder, "crawl_sources"):
        for e in entries:
            if e["name"] is not None:
                requests[f"{s['url']}&q={form_encode(e['name'])}"].append((s["name"], e["id"]))
    want = []
    for r in rows(folder, "responses"):
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for topic, cid in requests.get(r["request_url"], []):
            tagged = {**doc, "currency": cid}
            want.append((topic, cid, r["request_url"], json.dumps(tagged, sort_keys=True)))
    # Values compare as JSON: both sides are parsed and written the same way.
    got = [(t, c, u, json.dumps(json.loads(v), sort_keys=True))
           for t, c, u, v in collect(ir.crawl_publish_report(spark, folder),
                                     "topic", "crypto_id", "request_url", "value")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_cross_asset_urls(spark, folder, every):
    got = collect(ir.cross_asset_urls_report(spark, folder), "target", "url", "assets", "items", "kept_crypto_id")
    stored = {}
    for t in ("news_mentions", "social_mentions"):
        for r in sorted(rows(folder, t), key=lambda r: r["id"]):
            if r["url"] is not None:
                stored.setdefault((t, r["url"]), []).append(r["crypto_id"])
    groups = defaultdict(list)
    for it in every.items:
        if every.candidate(it) and it.url is not None:
            groups[(it.target, it.url)].append(it)
    want = []
    for (t, url), its in groups.items():
        held = stored.get((t, url), [])
        ids = {i.crypto_id for i in its} | set(held)
        ids.discard(None)
        if len(ids) >= 2:
            kept = held[0] if held else min(its, key=lambda i: i.arrival).crypto_id
            want.append((t, url, len(ids), len(its), kept))
    assert got == sorted(want, key=repr)
