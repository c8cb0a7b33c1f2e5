"""Dashboard queries over the stored mention tables.

Every query aggregates each fact table at most once, grouped by asset, and only
then joins the small per-asset results to the asset table. Spark runs these as
partial + final hash aggregates, so a hot asset never lands whole in one task,
and no fact table is ever joined to another one.

The dashboard's established numbers are those of joining both fact tables to
the assets at once, which multiplies every news count by the asset's social row
count and vice versa. Queries that keep those numbers say so (``fan_out``);
they compute the same values arithmetically, in linear time, and
``fan_out=False`` gives the true counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.timecol import as_of_value, minus_hours, ts_lit
from mentionflow.sources.tables import MentionTables, fetched

DAY = 24


def percent_change(last: Column, prev: Column) -> Column:
    """``(last - prev) * 100 / prev`` as a double; 0 when either side is NULL or prev is 0."""
    last_d, prev_d = last.cast("double"), prev.cast("double")
    return (F.when(last.isNull() | prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise((last_d - prev_d) * F.lit(100.0) / prev_d))


def asset_columns(assets: DataFrame) -> DataFrame:
    return assets.select("crypto_id", F.col("name").alias("crypto_name"), "symbol")


def news_stats(news: DataFrame, as_of) -> DataFrame:
    """Per-asset news aggregates used by several dashboard queries."""
    recent = F.col("fetch_date") >= minus_hours(as_of, DAY)
    score = F.col("sentiment_score")
    return (news.filter(F.col("crypto_id").isNotNull())
            .groupBy("crypto_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(recent).alias("n_recent"),
                 F.count_if(score >= 0).alias("n_pos"),
                 F.count_if(score < 0).alias("n_neg"),
                 F.sum(score).alias("n_sent_sum"),
                 F.count(score).alias("n_sent_cnt")))


def social_stats(social: DataFrame, as_of) -> DataFrame:
    """Per-asset social aggregates; both day windows come from one scan."""
    fetch = F.col("fetch_date")
    last_day = fetch >= minus_hours(as_of, DAY)
    prev_day = fetch.between(minus_hours(as_of, 2 * DAY), minus_hours(as_of, DAY))
    score = F.col("sentiment_score")
    return (social.filter(F.col("crypto_id").isNotNull())
            .groupBy("crypto_id")
            .agg(F.count(F.lit(1)).alias("s"),
                 F.count_if(last_day).alias("s_recent"),
                 F.count_if(prev_day).alias("s_prev"),
                 F.sum(F.when(last_day, F.col("score").cast("bigint"))).alias("score_last"),
                 F.sum(F.when(prev_day, F.col("score").cast("bigint"))).alias("score_prev"),
                 F.count_if(score >= 0).alias("s_pos"),
                 F.count_if(score < 0).alias("s_neg"),
                 F.sum(score).alias("s_sent_sum"),
                 F.count(score).alias("s_sent_cnt")))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def joined_count(rows: Column, others: Column) -> Column:
    """How often ``rows`` appear once joined to ``others``: a product; NULL where it is beyond BIGINT."""
    return F.try_multiply(rows, F.greatest(others, F.lit(1).cast("bigint")))


def _pairs(rows: Column, others: Column) -> Column:
    """The exact product of two counts, for ranking."""
    return rows.cast("decimal(19,0)") * others.cast("decimal(19,0)")


def _sign_flag(total: str, count: str) -> Column:
    """1.0 when the exact mean is >= 0, 0.0 when negative, NULL with no values.

    The sign of the mean is the sign of the exact decimal sum, which avoids the
    rounding of a decimal average.
    """
    return (F.when(_zero(count) == 0, F.lit(None).cast("double"))
            .when(F.col(total) >= 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def totals(tables: MentionTables, as_of=None) -> DataFrame:
    """News and social volume fetched since ``as_of - 24h`` (no upper bound).

    Each side is counted where it is scanned; only two partial counts meet.
    """
    since = minus_hours(as_of, DAY)
    news = fetched(tables.news, since).agg(F.count(F.lit(1)).alias("n"))
    social = fetched(tables.social, since).agg(F.count(F.lit(1)).alias("n"))
    both = (news.select(F.col("n").alias("news_count"), F.lit(0).cast("bigint").alias("social_count"))
            .unionByName(social.select(F.lit(0).cast("bigint").alias("news_count"),
                                       F.col("n").alias("social_count"))))
    return both.agg(F.sum("news_count").cast("bigint").alias("news_count"),
                    F.sum("social_count").cast("bigint").alias("social_count"))


def top_post(tables: MentionTables) -> DataFrame:
    """The highest-scoring post of all time; a NULL score ranks first, ties to the lowest id."""
    return (tables.social.filter(F.col("is_post"))
            .orderBy(F.desc_nulls_first("score"), F.asc("id"))
            .limit(1)
            .select(F.col("id").cast("bigint").alias("id"), "url"))


def top_movers(tables: MentionTables, as_of=None, k: int = 3) -> DataFrame:
    """Assets whose summed post score changed most from the previous day to the last one."""
    stats = social_stats(fetched(tables.social, minus_hours(as_of, 2 * DAY)), as_of)
    return (asset_columns(tables.assets)
            .join(stats, "crypto_id", "left")
            .select("crypto_id", "crypto_name", "symbol",
                    percent_change(F.col("score_last"), F.col("score_prev")).alias("change"))
            .orderBy(F.desc("change"), F.asc("crypto_id"))
            .limit(k))


def _daily_series(assets: DataFrame, social: DataFrame, as_of) -> DataFrame:
    """Zero-filled post counts by creation day for the 7 days ending on date(as_of)."""
    t = as_of_value(as_of)
    first_day = t.date().toordinal() - 6
    start = dt.datetime.fromordinal(first_day)
    end = dt.datetime.fromordinal(t.date().toordinal() + 1)
    d0 = F.lit(start.date())
    counts = (social.filter(F.col("crypto_id").isNotNull())
              .filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
              .groupBy("crypto_id", F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("crypto_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day")))
    mentions = F.transform(
        F.sequence(F.lit(0), F.lit(6)),
        lambda i: F.coalesce(F.element_at(F.col("by_day"), F.date_add(d0, i)), F.lit(0).cast("bigint")))
    return (asset_columns(assets)
            .join(counts, "crypto_id", "left")
            .select("crypto_id", "crypto_name", "symbol",
                    F.when(F.col("by_day").isNull(), F.array_repeat(F.lit(0).cast("bigint"), 7))
                    .otherwise(mentions).alias("mentions")))


def daily_social_series(tables: MentionTables, as_of=None, k: int = 3) -> DataFrame:
    """The daily post chart for the ``k`` lowest asset ids."""
    chosen = tables.assets.orderBy("crypto_id").limit(k)
    social = tables.social.join(chosen.select("crypto_id"), "crypto_id", "left_semi")
    return _daily_series(chosen, social, as_of)


def daily_social_series_all(tables: MentionTables, as_of=None) -> DataFrame:
    """The daily post chart for every asset."""
    return _daily_series(tables.assets, tables.social, as_of)


def top_news_counts(tables: MentionTables, as_of=None, k: int = 3) -> DataFrame:
    """Assets with the most articles fetched in the last 7 days; only assets with one compete."""
    counts = (fetched(tables.news, minus_hours(as_of, 7 * DAY))
              .filter(F.col("crypto_id").isNotNull())
              .groupBy("crypto_id").agg(F.count(F.lit(1)).alias("news_count")))
    return (asset_columns(tables.assets)
            .join(counts, "crypto_id", "inner")
            .orderBy(F.desc("news_count"), F.asc("crypto_id"))
            .limit(k))


def _both_stats(tables: MentionTables, as_of) -> DataFrame:
    return (asset_columns(tables.assets)
            .join(news_stats(tables.news, as_of), "crypto_id", "left")
            .join(social_stats(tables.social, as_of), "crypto_id", "left"))


def media_sentiments(tables: MentionTables, as_of=None, k: int = 3, fan_out: bool = True) -> DataFrame:
    """Positive and negative counts per channel for the ``k`` most active assets.

    With ``fan_out`` the ranking and counts are those of the double join: the
    rank is the number of news-social pairs with a recent member, and each
    channel's counts are multiplied by the other channel's row count. Without
    it, the rank is the number of recent mentions and counts are plain.
    """
    n, s = _zero("n"), _zero("s")
    if fan_out:
        n_old, s_old = n - _zero("n_recent"), s - _zero("s_recent")
        rank = _pairs(n, s) - _pairs(n_old, s_old)
        eligible = (rank > 0) | (n == 0) | (s == 0)
        news_mult, social_mult = s, n
    else:
        rank = _zero("n_recent") + _zero("s_recent")
        eligible = F.lit(True)
        news_mult = social_mult = F.lit(1).cast("bigint")
    return (_both_stats(tables, as_of)
            .withColumn("rank", rank)
            .filter(eligible)
            .orderBy(F.desc("rank"), F.asc("crypto_id"))
            .limit(k)
            .select("crypto_id", "crypto_name", "symbol",
                    joined_count(_zero("n_pos"), news_mult).alias("positive_news_sentiment_count"),
                    joined_count(_zero("n_neg"), news_mult).alias("negative_news_sentiment_count"),
                    joined_count(_zero("s_pos"), social_mult).alias("positive_social_sentiment_count"),
                    joined_count(_zero("s_neg"), social_mult).alias("negative_social_sentiment_count")))


def asset_summary(tables: MentionTables, as_of=None, fan_out: bool = True) -> DataFrame:
    """Per-asset change in post count, volumes and sentiment sign flags, ordered by name."""
    n, s = _zero("n"), _zero("s")
    if fan_out:
        social_count, news_count = joined_count(s, n), joined_count(n, s)
    else:
        social_count, news_count = s, n
    return (_both_stats(tables, as_of)
            .select("crypto_id", "crypto_name", "symbol",
                    percent_change(_zero("s_recent"), _zero("s_prev")).alias("change"),
                    social_count.alias("social_count"),
                    news_count.alias("news_count"),
                    _sign_flag("s_sent_sum", "s_sent_cnt").alias("social_sentiment_score"),
                    _sign_flag("n_sent_sum", "n_sent_cnt").alias("news_sentiment_score"),
                    F.collate(F.col("crypto_name"), "UNICODE").alias("_order"))
            .orderBy("_order", "crypto_id")
            .drop("_order"))


def summary_replay(tables: MentionTables, as_of, fan_out: bool = True) -> DataFrame:
    """``asset_summary`` as it looked at a past ``as_of``: later fetches are ignored."""
    cutoff = ts_lit(as_of)
    past = MentionTables(assets=tables.assets,
                         news=fetched(tables.news, until=cutoff),
                         social=fetched(tables.social, until=cutoff))
    return asset_summary(past, as_of, fan_out=fan_out)


__all__ = [
    "totals", "top_post", "top_movers", "daily_social_series", "daily_social_series_all",
    "top_news_counts", "media_sentiments", "asset_summary", "summary_replay",
    "percent_change", "news_stats", "social_stats",
]


def daily_sentiment(tables: MentionTables, as_of=None, days: int = 7) -> DataFrame:
    """Per asset and UTC fetch day: each channel's mention count and mean sentiment.

    Covers the ``days`` calendar days ending on ``date(as_of)``; only rows
    fetched up to ``as_of`` count, so a past ``as_of`` replays the chart. Each
    fact table is aggregated once by (asset, day), and the asset x day grid,
    ``days`` rows per asset, is built with ``explode`` and joined to both. A day
    with no rows has count 0 and a NULL mean.
    """
    t = as_of_value(as_of)
    first = t.date() - dt.timedelta(days=days - 1)
    lo, hi = ts_lit(dt.datetime.combine(first, dt.time())), ts_lit(t)

    def per_day(df: DataFrame, channel: str) -> DataFrame:
        score = F.col("sentiment_score")
        return (fetched(df, lo, hi).filter(F.col("crypto_id").isNotNull())
                .groupBy("crypto_id", F.to_date("fetch_date").alias("day"))
                .agg(F.count(F.lit(1)).alias(f"{channel}_count"),
                     F.sum(score).alias("_sum"), F.count(score).alias("_cnt"))
                .select("crypto_id", "day", f"{channel}_count",
                        F.when(F.col("_cnt") > 0, F.col("_sum").cast("double") / F.col("_cnt"))
                        .alias(f"avg_{channel}_sentiment")))

    grid = tables.assets.select("crypto_id", F.explode(F.sequence(F.lit(first), F.lit(t.date()))).alias("day"))
    return (grid.join(per_day(tables.news, "news"), ["crypto_id", "day"], "left")
            .join(per_day(tables.social, "social"), ["crypto_id", "day"], "left")
            .select("day", "crypto_id", _zero("news_count").alias("news_count"), "avg_news_sentiment",
                    _zero("social_count").alias("social_count"), "avg_social_sentiment"))
