"""Records that readers commonly fail on, published pages, and jobs that are run again.

The pages and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from mentionflow.operators import records
from mentionflow.plans import ingest_reports, rollup
from mentionflow.schemas import RECORD_DDL
from mentionflow.session import scratch_dir
from mentionflow.sources import catalogs
from mentionflow.sources.store import NEWS, REJECTS
from mentionflow.sources.tables import MentionTables
from mentionflow.streaming.reports import build_ingest

AT = dt.datetime(2030, 1, 1)


def page(url: str, headline: str = '"fine"', extra: str = "1") -> bytes:
    item = (f'{{"_id": "{url}", "web_url": "https://example.org/{url}", "headline": {{"main": {headline}}}, '
            f'"lead_paragraph": "text", "pub_date": "2029-12-31T10:00:00Z", "more": {extra}}}')
    return f'{{"response": {{"docs": [{item}]}}, "currency": 1}}'.encode()


def test_odd_records_do_not_stop_the_ingest(spark, sf_dir):
    values = [page("plain"), page("half-emoji", headline='"cut \\ud83d"'), page("digits", extra="7" * 1500),
              page("deep", extra="[" * 3000 + "]" * 3000), page("last")]
    recs = spark.createDataFrame([("NYTimes", 0, 10**9 + k, AT, bytearray(v)) for k, v in enumerate(values)], RECORD_DDL)
    ingest = build_ingest(spark, sf_dir, scratch_dir(spark, "odd-records"))
    ingest.targets = (NEWS,)
    assert ingest.run_batch(recs) == 4
    assert {r.article_id for r in ingest.store.read(NEWS).collect()} == {"plain", "half-emoji", "digits", "last"}
    assert [(r.offset, r.reason) for r in ingest.store.read(REJECTS).collect()] == [(10**9 + 3, "unreadable_json")]
    assert ingest.run_batch(recs) == 0
    assert (ingest.store.read(NEWS).count(), ingest.store.read(REJECTS).count()) == (4, 1)


def test_published_records_can_be_read_back(spark):
    rows = [("NYTimes" if k % 2 else "Reddit", k, f"u{k}", AT + dt.timedelta(hours=k), json.dumps({"currency": k})) for k in range(12)]
    tagged = spark.createDataFrame(rows, "topic STRING, crypto_id INT, request_url STRING, fetched_at TIMESTAMP, value STRING")
    path = scratch_dir(spark, "published")
    catalogs.publish(tagged, "parquet", path)
    catalogs.publish(tagged, "parquet", path)
    sources = spark.createDataFrame([("NYTimes",), ("Reddit",)], "name STRING")
    back = records.subscribe(spark.read.parquet(path), sources)
    assert sorted(r.v for r in back.select(F.decode("value", "UTF-8").alias("v")).collect()) == sorted([r[4] for r in rows] * 2)


def test_backfill_with_a_step_above_the_window(spark, sf_dir):
    tables = MentionTables.load(spark, sf_dir)
    start = dt.datetime(2026, 11, 26)
    got = rollup.metrics_backfill(tables, start, start + dt.timedelta(days=2), step_hours=48)
    for day in (0, 2):
        at = start + dt.timedelta(days=day)
        alone = rollup.window_metrics(tables, at)
        mine = got.where(F.unix_micros("as_of") == F.unix_micros(F.lit(at.isoformat(sep=" ")).cast("timestamp"))).select(*alone.columns)
        assert mine.exceptAll(alone).count() == alone.exceptAll(mine).count() == 0


def test_validation_and_scoring_read_no_stored_mention(spark, sf_dir):
    for report in (ingest_reports.validate_news_rows_report, ingest_reports.score_posts_report):
        files = report(spark, sf_dir).inputFiles()
        assert not [f for f in files if "_mentions" in f]
