"""Hourly totals per asset: stored once, extended by each ingest, and merged when read.

A window rollup then reads one row per asset and hour instead of every mention,
and the mentions themselves only for the hours that the window cuts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.timecol import as_of_value, ts_lit
from mentionflow.plans.rollup import metric_values
from mentionflow.sources.tables import MentionTables, fetched

COUNTS = ["news_count", "social_count", "news_scored", "social_scored"]
SUMS = {"news_sentiment": "decimal(20,4)", "social_sentiment": "decimal(20,4)",
        "total_comments": "bigint", "total_score": "bigint"}
HOUR = dt.timedelta(hours=1)


def merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Partial totals added up; a sum without any value stays NULL."""
    return parts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def hourly_totals(news: DataFrame, social: DataFrame) -> DataFrame:
    """One row per asset and UTC hour of ``fetch_date`` with any mention; mentions without asset count nowhere."""
    def one_side(mentions: DataFrame, values: dict[str, Column]) -> DataFrame:
        none = {c: F.lit(0) for c in COUNTS} | {c: F.lit(None) for c in SUMS}
        kinds = {c: "bigint" for c in COUNTS} | SUMS
        return (mentions.where(F.col("crypto_id").isNotNull())
                .select("crypto_id", F.date_trunc("hour", "fetch_date").alias("hour"),
                        *[(none | values)[c].cast(kind).alias(c) for c, kind in kinds.items()]))

    scored = F.col("sentiment_score").isNotNull()
    both = one_side(news, {"news_count": F.lit(1), "news_scored": scored.cast("int"),
                           "news_sentiment": F.col("sentiment_score")}).unionByName(
        one_side(social, {"social_count": F.lit(1), "social_scored": scored.cast("int"),
                          "social_sentiment": F.col("sentiment_score"),
                          "total_comments": F.col("comment_count"), "total_score": F.col("score")}))
    return merged(both, ["crypto_id", "hour"])


def window_metrics_by_hour(hours: DataFrame, tables: MentionTables, as_of=None, window_hours: float = 24,
                           fan_out: bool = True) -> DataFrame:
    """``rollup.window_metrics`` from stored hourly totals; mentions are read only where the window cuts an hour.

    ``hours`` may hold several partial rows per asset and hour.
    """
    end = as_of_value(as_of)
    start = end - dt.timedelta(hours=window_hours)
    first = start.replace(minute=0, second=0, microsecond=0)
    first += HOUR if first < start else dt.timedelta()
    last = max(end.replace(minute=0, second=0, microsecond=0), first)
    # [start, first) and [last, end] are cut; a window inside one hour is all in the second span.
    spans = [(ts_lit(start), ts_lit(first - dt.timedelta(microseconds=1)))] if start < first <= end else []
    spans.append((ts_lit(last if first <= end else start), ts_lit(end)))
    parts = hours.where((F.col("hour") >= ts_lit(first)) & (F.col("hour") < ts_lit(last)))
    for since, until in spans:
        parts = parts.unionByName(hourly_totals(fetched(tables.news, since, until), fetched(tables.social, since, until)),
                                  allowMissingColumns=True)
    totals = merged(parts, ["crypto_id"]).select(
        "crypto_id", "news_count", "social_count", F.col("news_sentiment").alias("n_sum"), F.col("news_scored").alias("n_cnt"),
        F.col("social_sentiment").alias("s_sum"), F.col("social_scored").alias("s_cnt"),
        F.col("total_comments").alias("comments"), F.col("total_score").alias("score_sum"))
    return tables.assets.select("crypto_id").join(totals, "crypto_id", "left").select("crypto_id", *metric_values(fan_out))
