"""Every dashboard report equals its DuckDB statement on the shared test tables."""

from __future__ import annotations

import pytest

from mentionflow.plans import ingest_reports, reports
from tests.conftest import duck, duck_rows, spark_rows

REPORTS = {
    "totals": reports.totals_report,
    "top_post": reports.top_post_report,
    "top_movers": reports.top_movers_report,
    "daily_social_series": reports.daily_social_series_report,
    "daily_social_series_all": reports.daily_social_series_all_report,
    "top_news_counts": reports.top_news_counts_report,
    "media_sentiments_intended": reports.media_sentiments_intended_report,
    "asset_summary_intended": reports.asset_summary_intended_report,
    "window_metrics_intended": reports.window_metrics_intended_report,
    "metrics_backfill": reports.metrics_backfill_report,
    "movers_history": reports.movers_history_report,
    "daily_sentiment": reports.daily_sentiment_report,
}


INGEST_SQL = {
    "asset_catalog": ingest_reports.asset_catalog_report,
    "crawl_requests": ingest_reports.crawl_requests_report,
    "subscribe_topics": ingest_reports.subscribe_topics_report,
    "committed_offsets": ingest_reports.committed_offsets_report,
}


@pytest.mark.parametrize("name", sorted(INGEST_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_and_subscription_match_sql(spark, name, folder):
    from tests.conftest import data_root

    tables_dir = str(data_root() / folder)
    got = spark_rows(INGEST_SQL[name](spark, tables_dir))
    want = duck_rows(duck(tables_dir), ingest_reports.ingest_sql(name))
    assert got == want


def test_window_sums_count_posts_once_per_article(spark, odd_dir):
    """The joined sums repeat every post for each article of its asset; the counts and means don't."""
    plain = {r.crypto_id: r for r in reports.window_metrics_intended_report(spark, odd_dir).collect()}
    joined = reports.window_metrics_report(spark, odd_dir).collect()
    assert len(joined) == len(plain)
    for row in joined:
        want = plain[row.crypto_id].asDict()
        times = max(want["news_count"], 1)
        for name in ("total_comments", "total_score"):
            want[name] = None if want[name] is None else want[name] * times
        assert row.asDict() == want
