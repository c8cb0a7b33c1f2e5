"""Scheduled dashboard reports over a folder of stored tables.

Each report reads the tables under ``tables_dir`` and evaluates one dashboard
query at the report time: the start of the latest 12-hour crawl cycle seen in
the mention tables (crawls run at 00:00 and 12:00 UTC). Histories span every
crawl in the tables. ``report_sql`` gives the DuckDB statement that states the
same result, with the same time rules written in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mentionflow.functions.timecol import crawl_boundary, fetch_span
from mentionflow.plans import dashboard, rollup, sql
from mentionflow.sources.tables import MentionTables

REPLAY_LAG = dt.timedelta(days=7)


def _load(spark: SparkSession, tables_dir: str) -> tuple[MentionTables, dt.datetime, dt.datetime]:
    tables = MentionTables.load(spark, tables_dir)
    first, last = fetch_span(tables.news, tables.social)
    return tables, crawl_boundary(first), crawl_boundary(last)


def totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.totals(tables, as_of)


def top_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_post(MentionTables.load(spark, tables_dir))


def top_movers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.top_movers(tables, as_of)


def daily_social_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.daily_social_series(tables, as_of)


def daily_social_series_all_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.daily_social_series_all(tables, as_of)


def top_news_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.top_news_counts(tables, as_of)


def media_sentiments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.media_sentiments(tables, as_of)


def media_sentiments_intended_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.media_sentiments(tables, as_of, fan_out=False)


def asset_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.asset_summary(tables, as_of)


def asset_summary_intended_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.asset_summary(tables, as_of, fan_out=False)


def summary_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as it stood one week before the report time."""
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.summary_replay(tables, as_of - REPLAY_LAG)


def daily_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and mean sentiment per asset and channel, the week up to the report time."""
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.daily_sentiment(tables, as_of)


def window_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return rollup.window_metrics(tables, as_of)


def window_metrics_intended_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return rollup.window_metrics(tables, as_of, fan_out=False)


def metrics_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _, as_of = _load(spark, tables_dir)
    return rollup.metrics_snapshot(tables, as_of)


def metrics_backfill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots at every crawl from the first one in the tables to the report time."""
    tables, first, as_of = _load(spark, tables_dir)
    return rollup.metrics_backfill(tables, first, as_of)


def movers_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movers at every midnight from the first fetch day to the report day."""
    tables, first, as_of = _load(spark, tables_dir)
    return rollup.movers_history(tables, first.date(), as_of.date())


def report_sql(name: str) -> str:
    """The DuckDB statement for a report, with the report-time rules filled in."""
    params = {
        "metrics_backfill": {"start": f"({sql.FIRST_CRAWL})", "end": f"({sql.REPORT_TIME})"},
        "movers_history": {"start_day": f"({sql.FIRST_DAY})", "end_day": f"({sql.REPORT_DAY})"},
    }.get(name, {"as_of": f"({sql.REPORT_TIME})"})
    return sql.load(name, **params)
