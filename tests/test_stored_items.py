"""Further sources, ingest partition by partition, the URL index and tables by day."""

from __future__ import annotations

import datetime as dt

import pytest

from mentionflow.functions.timecol import fetch_span, report_time
from mentionflow.operators import records
from mentionflow.plans import dashboard, hourly, rollup, store_reports
from mentionflow.plans import ingest_reports as ir
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import read_table
from mentionflow.streaming.reports import build_ingest, stream_batches_report
from tests.conftest import data_root, spark_rows
from tests.consumer_model import Consumer

PREFIX = "https://forum.example"


@pytest.fixture(scope="module")
def odd() -> str:
    return str(data_root() / "odd")


def test_added_source_equals_the_model(spark, odd):
    want, _ = Consumer(odd, PREFIX, any_page=("Blogroll",)).cut()
    assert {it.topic for it in want} >= {"Blogroll", "Reddit"}
    got = ir.ingest_added_source_report(spark, odd).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        ((*it.key, it.target, it.mapped.get("article_id", it.mapped.get("post_id")), it.crypto_id, it.url) for it in want), key=repr)


def test_partition_by_partition_equals_the_model(spark, odd):
    model = Consumer(odd, PREFIX, by_partition=True)
    kept, rejected = model.cut()
    want = [(it.partition, it.target, it.topic, it.offset, it.pos, it.crypto_id, it.url, None) for it in kept]
    want += [(part, "rejects", topic, offset, pos, None, None, reason)
             for (topic, part, offset, pos), reason in {**rejected, **model.record_rejects()}.items()]
    assert sorted(map(tuple, stream_batches_report(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_url_index_reads_only_the_folders_it_needs(spark):
    store = st.TableStore(spark, scratch_dir(spark, "index"))
    rows = [(t, f"https://made-up.example/{k}") for k in range(500) for t in (st.NEWS, st.SOCIAL)] + [(st.NEWS, None)]
    store.index_urls(spark.createDataFrame(rows, "target STRING, url STRING"), 0)
    store.index_urls(spark.createDataFrame([(st.NEWS, "https://made-up.example/later")], "target STRING, url STRING"), 1)
    asked = spark.createDataFrame([("https://made-up.example/7",), ("https://made-up.example/later",), ("unknown",)], "url STRING")
    hits = store.stored_urls(st.NEWS, asked)
    assert {r.url for r in hits.collect()} == {"https://made-up.example/7", "https://made-up.example/later"}
    assert {r.url for r in store.stored_urls(st.NEWS, asked, but_batch=1).collect()} == {"https://made-up.example/7"}
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_tables_by_day_answer_as_before(spark, odd):
    base = st.load_base(spark, odd)
    stored = store_reports.stored_by_day(base, st.TableStore(spark, scratch_dir(spark, "by-day")))
    for old, new in ((base.news, stored.news), (base.social, stored.social)):
        new = new.select(*old.columns)
        assert new.dtypes == old.dtypes and new.count() == old.count() and new.exceptAll(old).count() == 0
    assert fetch_span(stored.news, stored.social) == fetch_span(base.news, base.social)
    as_of = report_time(base.news, base.social)
    for query in (dashboard.totals, dashboard.top_movers, dashboard.top_news_counts, dashboard.asset_summary):
        assert spark_rows(query(stored, as_of)) == spark_rows(query(base, as_of))
    plan = dashboard.totals(stored, as_of)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(fetch_day") == 2


def test_hourly_totals_follow_the_ingest(spark, odd):
    """Stored totals equal those computed anew, and a window over them equals the full rollup, cut hours included."""
    ingest = build_ingest(spark, odd, scratch_dir(spark, "hours"))
    ingest.fill_hours()
    fetched = read_table(spark, odd, "messages")
    assert ingest.run_batch(fetched) > 0 and ingest.run_batch(fetched) == 0
    hours, tables = ingest.store.read(st.HOURS), ingest.tables()
    assert spark_rows(hourly.merged(hours, ["crypto_id", "hour"])) == spark_rows(hourly.hourly_totals(tables.news, tables.social))
    at = ingest.refresh_as_of
    for as_of, width in ((at, 24), (at + dt.timedelta(minutes=17, seconds=3), 24), (at + dt.timedelta(minutes=50), 0.5),
                         (at + dt.timedelta(minutes=20), 0.75), (at, 0.5)):
        assert spark_rows(hourly.window_metrics_by_hour(hours, tables, as_of, width)) == \
            spark_rows(rollup.window_metrics(tables, as_of, width))


def test_crawl_cycle_stores_each_url_once(spark, odd):
    added = ir.crawl_cycle_report(spark, odd).collect()
    urls = [(r.target, r.url) for r in added if r.url is not None]
    stored = {(t, r.url) for t in (st.NEWS, st.SOCIAL) for r in read_table(spark, odd, t).select("url").collect()}
    assert urls and len(urls) == len(set(urls)) and not stored & set(urls)


def test_ledger_has_one_bit_for_each_offset(spark):
    """Offsets with gaps, at the edges of a row, in any order, and of several partitions."""
    offsets = [0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, 3_000_000_000, *range(100, 5_000, 3)]
    read = spark.createDataFrame([("a", 0, o) for o in offsets] + [("a", 1, 2), ("b", 0, 2)], "topic STRING, partition INT, offset LONG")
    ledger = records.offset_bitmaps(read.where("offset % 2 = 0")).unionByName(records.offset_bitmaps(read.where("offset % 2 = 1")))
    assert ledger.count() < 15
    asked = spark.createDataFrame([(t, p, o) for t in "abc" for p in (0, 1) for o in {*offsets, *range(5_100), 32_766, 65_535}] + [("a", 0, None)],
                                  read.schema)
    new = {tuple(r) for r in records.unread(asked, ledger).collect()}
    assert new == {tuple(r) for r in asked.collect()} - {tuple(r) for r in read.collect()}


def test_empty_tables_keep_their_columns(spark):
    store = st.TableStore(spark, scratch_dir(spark, "setup"))
    for name in st.APPEND_TABLES:
        store.create(name)
        assert {c for c in store.read(name).columns} <= set(spark.read.parquet(store.path(name)).columns)
        assert store.read(name).count() == 0
