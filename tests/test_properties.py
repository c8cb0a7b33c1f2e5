"""Laws that hold whatever the data: partitioning, and accounting for every item."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import dashboard, rollup
from mentionflow.plans import ingest_reports as ir
from mentionflow.functions.timecol import report_time
from mentionflow.plans.ingest import IngestInputs, IngestPlan
from mentionflow.operators.items import NEWS, SOCIAL
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import MentionTables, read_table
from mentionflow.streaming.reports import build_ingest
from tests.conftest import data_root, spark_rows


@pytest.fixture(scope="module")
def odd():
    return str(data_root() / "odd")


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_change_results(spark, odd, parts):
    tables = MentionTables.load(spark, odd)
    as_of = report_time(tables.news, tables.social)
    split = MentionTables(assets=tables.assets.repartition(parts),
                          news=tables.news.repartition(parts, "url"),
                          social=tables.social.repartition(parts, "id"))
    for query in (dashboard.asset_summary, dashboard.media_sentiments, rollup.window_metrics,
                  dashboard.daily_sentiment):
        assert spark_rows(query(split, as_of)) == spark_rows(query(tables, as_of))


def test_kept_plus_rejected_items_are_all_items(spark, odd):
    items = ir.explode_items_report(spark, odd).count()
    kept = ir.cut_page_at_first_error_report(spark, odd).count()
    rejected = ir.ingest_rejects_report(spark, odd).where(F.col("pos").isNotNull()).count()
    assert kept + rejected == items


def test_lenient_accounts_for_every_item(spark, odd):
    plan = IngestPlan(IngestInputs.load(spark, odd), subscribe=True)
    for target in (NEWS, SOCIAL):
        total = plan.ledger[target].count()
        kept = plan.lenient_kept(target).count()
        rejected = plan.lenient_rejects().where(F.col("topic").isin(
            *(["Reddit"] if target == SOCIAL else ["NYTimes", "TheGuardian"])) & F.col("pos").isNotNull()).count()
        assert kept + rejected == total


def test_a_second_run_stores_nothing(spark, odd):
    """The store-backed batch job skips records it ingested before, NULL URLs included."""
    ingest = build_ingest(spark, odd, scratch_dir(spark, "rerun"))
    records = read_table(spark, odd, "messages")
    first = ingest.run_batch(records)
    assert first == ir.ingest_news_report(spark, odd).count() + ir.ingest_social_report(spark, odd).count()
    assert ingest.run_batch(records) == 0
    assert ingest.store.read(st.NEWS).count() + ingest.store.read(st.SOCIAL).count() == first


def test_summary_after_ingest_reads_the_appended_rows(spark, odd):
    tables = MentionTables.load(spark, odd)
    as_of = report_time(tables.news, tables.social)
    news, social = ir.ingest_news_report(spark, odd), ir.ingest_social_report(spark, odd)
    merged = MentionTables(assets=tables.assets,
                           news=tables.news.select(*news.columns).unionByName(news),
                           social=tables.social.select(*social.columns).unionByName(social))
    cols = ["crypto_id", "change", "social_count", "news_count"]
    want = spark_rows(dashboard.asset_summary(merged, as_of).select(*cols))
    assert spark_rows(ir.summary_after_ingest_report(spark, odd).select(*cols)) == want
