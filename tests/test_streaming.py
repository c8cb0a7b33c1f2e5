"""The continuous ingest: equal to the batch job, replay-safe and restartable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.operators.items import NEWS
from mentionflow.plans import ingest_reports as ir
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import read_table, table_path
from mentionflow.streaming.ingest_stream import StreamIngest, record_stream
from mentionflow.streaming.reports import build_ingest
from tests.conftest import data_root

NEWS_COLS = ["crypto_id", "fetch_date", "article_id", "url", "headline", "content",
             "sentiment_score", "author", "read_count", "published_date"]
SOCIAL_COLS = ["crypto_id", "fetch_date", "post_id", "subreddit", "url", "title", "content",
               "score", "comment_count", "sentiment_score", "is_post", "author", "created_at"]


@pytest.fixture(scope="module")
def odd():
    return str(data_root() / "odd")


def staged_records(spark, tables_dir: str, parts: int) -> str:
    """The folder's records written as ``parts`` files, one write each, oldest first."""
    landing = scratch_dir(spark, "landing")
    msgs = read_table(spark, tables_dir, "messages")
    bounds = msgs.select(F.percentile_approx(F.unix_micros("timestamp"),
                                             [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for i in range(parts):
        us = F.unix_micros("timestamp")
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (us > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (us <= F.lit(edges[i + 1]))
        msgs.where(cond).coalesce(1).write.mode("append").parquet(landing)
    return landing


def run(spark, tables_dir, source, max_files=None, ingest=None):
    ingest = ingest or build_ingest(spark, tables_dir, scratch_dir(spark, "stream-test"))
    ingest.run_available(record_stream(spark, "parquet", source, max_per_trigger=max_files))
    return ingest


def test_one_batch_equals_the_batch_job(spark, odd):
    ingest = run(spark, odd, table_path(odd, "messages"))
    for name, cols, batch in ((st.NEWS, NEWS_COLS, ir.ingest_news_report),
                              (st.SOCIAL, SOCIAL_COLS, ir.ingest_social_report)):
        streamed = ingest.store.read(name).select(*cols)
        expected = batch(spark, odd).select(*cols)
        assert streamed.count() == expected.count()
        assert streamed.exceptAll(expected).count() == 0
    rejects = ingest.store.read(st.REJECTS).drop(st.BATCH)
    assert rejects.exceptAll(ir.ingest_rejects_report(spark, odd)).count() == 0
    assert rejects.count() == ir.ingest_rejects_report(spark, odd).count()


def test_batches_keep_urls_unique_and_ids_new(spark, odd):
    ingest = run(spark, odd, staged_records(spark, odd, 4), max_files=1)
    assert ingest.store.next_batch(st.RECORDS) >= 2
    for name, base in ((st.NEWS, ingest.base.news), (st.SOCIAL, ingest.base.social)):
        added = ingest.store.read(name)
        both = base.select("url", "id").unionByName(added.select("url", "id"))
        assert both.where(F.col("url").isNotNull()).groupBy("url").count().where("count > 1").count() == 0
        assert both.groupBy("id").count().where("count > 1").count() == 0
    # Every metrics refresh is kept, one snapshot per batch that wrote rows.
    snaps = ingest.store.read(st.METRICS).groupBy(st.BATCH).count().collect()
    assert snaps and all(r["count"] == ingest.base.assets.count() for r in snaps)


def test_redelivered_records_add_nothing(spark, odd):
    landing = staged_records(spark, odd, 2)
    ingest = run(spark, odd, landing, max_files=1)
    counts = {n: ingest.store.read(n).count() for n in (st.NEWS, st.SOCIAL, st.REJECTS)}
    # The broker delivers every record again, as new files.
    read_table(spark, odd, "messages").coalesce(1).write.mode("append").parquet(landing)
    run(spark, odd, landing, max_files=1, ingest=ingest)
    assert {n: ingest.store.read(n).count() for n in counts} == counts


class CrashingIngest(StreamIngest):
    """Fails once, inside the second batch, after its news rows are written."""

    crashed = False

    def write_rows(self, plan, batch_id):
        if batch_id == 1 and not CrashingIngest.crashed:
            rows = plan.rows(NEWS, page_cut=self.page_cut)
            self.store.write_batch(st.NEWS, rows, batch_id)
            CrashingIngest.crashed = True
            raise RuntimeError("executor lost")
        return super().write_rows(plan, batch_id)


def test_restart_inside_a_batch_writes_everything_once(spark, odd):
    landing = staged_records(spark, odd, 3)
    plain = run(spark, odd, landing, max_files=1)
    root = scratch_dir(spark, "stream-restart")
    fields = build_ingest(spark, odd, root).__dict__
    crashing = CrashingIngest(**fields)
    with pytest.raises(Exception):
        run(spark, odd, landing, max_files=1, ingest=crashing)
    resumed = run(spark, odd, landing, max_files=1, ingest=StreamIngest(**fields))
    for name in (st.NEWS, st.SOCIAL, st.REJECTS):
        assert resumed.store.read(name).count() == plain.store.read(name).count()
    for name in (st.NEWS, st.SOCIAL):
        assert resumed.store.read(name).groupBy("id").count().where("count > 1").count() == 0


def test_idle_start_appends_one_snapshot(spark, odd):
    empty = scratch_dir(spark, "empty-landing")
    read_table(spark, odd, "messages").limit(0).write.parquet(empty)
    ingest = build_ingest(spark, odd, scratch_dir(spark, "idle"))
    ingest.run_available(record_stream(spark, "parquet", empty))
    ingest.run_available(record_stream(spark, "parquet", empty))
    metrics = ingest.store.read(st.METRICS)
    assert metrics.select(st.BATCH).distinct().count() == 2
    assert metrics.count() == 2 * ingest.base.assets.count()
    assert metrics.groupBy("id").count().where("count > 1").count() == 0
    assert ingest.last_snapshot().count() == ingest.base.assets.count()


def test_batch_jobs_and_streams_keep_each_others_rows(spark, odd):
    records = read_table(spark, odd, "messages")
    ingest = build_ingest(spark, odd, scratch_dir(spark, "mixed"))
    assert ingest.run_batch(records.where("partition % 2 = 0")) > 0
    first = {n: ingest.store.read(n).drop(st.BATCH) for n in (st.NEWS, st.SOCIAL, st.METRICS)}
    kept = {n: df.collect() for n, df in first.items()}
    run(spark, odd, table_path(odd, "messages"), ingest=ingest)
    for name, rows in kept.items():
        now = set(map(repr, ingest.store.read(name).drop(st.BATCH).collect()))
        assert rows and set(map(repr, rows)) < now
    assert ingest.run_batch(records) == 0
