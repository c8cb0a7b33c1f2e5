"""Trailing-window rollups: the per-asset metrics snapshot and its history.

The rollup counts each asset's mentions fetched in the closed window
``[as_of - window_hours, as_of]``. By default the snapshot keeps the
established numbers of joining both fact tables at once, in which the comment
and score sums are multiplied by the news count; ``fan_out=False`` gives the
plain sums.

Histories (a backfill of snapshots, day-by-day movers) never loop over time
points: each mention is expanded to the few time points whose window holds it
(at most ``window / step + 1``), then everything is aggregated in one pass and
joined to an asset x time grid built with ``explode``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.timecol import (DAY_MICROS, HOUR_MICROS, as_of_value, minus_hours,
                                           ts_lit)
from mentionflow.plans.dashboard import joined_count, percent_change
from mentionflow.sources.tables import MentionTables, fetched

METRIC_COLUMNS = ["crypto_id", "news_count", "social_count", "avg_news_sentiment",
                  "avg_social_sentiment", "total_comments", "total_score"]


def _news_window_agg(news: DataFrame, keys: list) -> DataFrame:
    return (news.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("news_count"),
                 F.sum("sentiment_score").alias("n_sum"),
                 F.count("sentiment_score").alias("n_cnt")))


def _social_window_agg(social: DataFrame, keys: list) -> DataFrame:
    return (social.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("social_count"),
                 F.sum("sentiment_score").alias("s_sum"),
                 F.count("sentiment_score").alias("s_cnt"),
                 F.sum(F.col("comment_count").cast("bigint")).alias("comments"),
                 F.sum(F.col("score").cast("bigint")).alias("score_sum")))


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count).cast("double"))


def metric_values(fan_out: bool) -> list[Column]:
    n = F.coalesce(F.col("news_count"), F.lit(0).cast("bigint"))
    s = F.coalesce(F.col("social_count"), F.lit(0).cast("bigint"))
    beside = n if fan_out else F.lit(1).cast("bigint")
    return [n.alias("news_count"), s.alias("social_count"),
            _mean("n_sum", "n_cnt").alias("avg_news_sentiment"),
            _mean("s_sum", "s_cnt").alias("avg_social_sentiment"),
            joined_count(F.col("comments"), beside).alias("total_comments"),
            joined_count(F.col("score_sum"), beside).alias("total_score")]


def window_metrics(tables: MentionTables, as_of=None, window_hours: float = 24,
                   fan_out: bool = True) -> DataFrame:
    """One row per asset with its counts, mean sentiments and sums in the window."""
    as_of = as_of_value(as_of)
    lo, hi = minus_hours(as_of, window_hours), ts_lit(as_of)
    attributed = F.col("crypto_id").isNotNull()
    news = _news_window_agg(fetched(tables.news, lo, hi).filter(attributed), ["crypto_id"])
    social = _social_window_agg(fetched(tables.social, lo, hi).filter(attributed), ["crypto_id"])
    return (tables.assets.select("crypto_id")
            .join(news, "crypto_id", "left")
            .join(social, "crypto_id", "left")
            .select("crypto_id", *metric_values(fan_out)))


def snapshot_rows(metrics: DataFrame, as_of, window_hours: float = 24,
                  first_id: Column | int = 1) -> DataFrame:
    """Stamp window metrics as snapshot rows, with new ids from ``first_id`` upward.

    Ids follow ``crypto_id`` order. The metrics hold one row per asset, so the
    numbering window sees a bounded input.
    """
    from pyspark.sql import Window

    as_of = as_of_value(as_of)
    first = first_id if isinstance(first_id, Column) else F.lit(first_id).cast("bigint")
    order = Window.orderBy("crypto_id")
    micros = int(window_hours * HOUR_MICROS)
    return metrics.select(
        (first + F.row_number().over(order) - 1).cast("bigint").alias("id"),
        "crypto_id",
        ts_lit(as_of).alias("calculation_time"),
        F.make_dt_interval(secs=F.lit(micros / 1_000_000).cast("decimal(18,6)")).alias("time_window"),
        "news_count", "social_count", "avg_news_sentiment", "avg_social_sentiment",
        "total_comments", "total_score",
        minus_hours(as_of, window_hours).alias("start_time"),
        ts_lit(as_of).alias("end_time"))


def metrics_snapshot(tables: MentionTables, as_of=None, window_hours: float = 24,
                     first_id: Column | int = 1, fan_out: bool = True) -> DataFrame:
    """The rows one rollup run appends to the snapshot table."""
    as_of = as_of_value(as_of)
    return snapshot_rows(window_metrics(tables, as_of, window_hours, fan_out), as_of,
                         window_hours, first_id)


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def metrics_backfill(tables: MentionTables, start, end, step_hours: float = 12,
                     window_hours: float = 24, fan_out: bool = True) -> DataFrame:
    """Window metrics at ``start, start + step, ...`` up to ``end``, for every asset.

    Each mention joins the windows ``[a - window, a]`` that contain it: the time
    points ``a`` with ``fetch_date <= a <= fetch_date + window``. Their indexes
    are computed arithmetically and exploded (a few per row), then all windows
    are aggregated in a single grouped pass.
    """
    start, end = as_of_value(start), as_of_value(end)
    step = int(step_hours * HOUR_MICROS)
    width = int(window_hours * HOUR_MICROS)
    start_us = int((start - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    last_k = int(((end - start) / dt.timedelta(microseconds=1)) // step)
    if last_k < 0:
        raise ValueError("end precedes start")

    def expand(df: DataFrame) -> DataFrame:
        rel = _micros(F.col("fetch_date")) - F.lit(start_us)
        k_lo = F.greatest(F.lit(0).cast("bigint"), -F.floor(-rel / F.lit(step)).cast("bigint"))
        k_hi = F.least(F.lit(last_k).cast("bigint"),
                       F.floor((rel + F.lit(width)) / F.lit(step)).cast("bigint"))
        lo_bound = start - dt.timedelta(microseconds=width)
        hi_bound = start + dt.timedelta(microseconds=last_k * step)
        return (fetched(df, ts_lit(lo_bound), ts_lit(hi_bound)).filter(F.col("crypto_id").isNotNull())
                .where(k_lo <= k_hi)  # with a step above the window, some mentions are in none
                .withColumn("k", F.explode(F.sequence(k_lo, k_hi))))

    news = _news_window_agg(expand(tables.news), ["crypto_id", "k"])
    social = _social_window_agg(expand(tables.social), ["crypto_id", "k"])
    grid = tables.assets.select(
        "crypto_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last_k).cast("bigint"))).alias("k"))
    as_of_col = F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(step)).alias("as_of")
    return (grid.join(news, ["crypto_id", "k"], "left")
            .join(social, ["crypto_id", "k"], "left")
            .select(as_of_col, "crypto_id", *metric_values(fan_out)))


def movers_history(tables: MentionTables, start_day, end_day) -> DataFrame:
    """The movers ``change`` for every asset at each midnight from ``start_day`` to ``end_day``.

    At midnight ``d`` the last day is ``[d - 1 day, d]`` and the previous day is
    ``[d - 2 days, d - 1 day]``; both are closed, so a post fetched exactly at
    midnight belongs to two last-day and two previous-day windows. Each post is
    expanded to those few days, and all days are summed in one pass.
    """
    first = as_of_value(start_day).date()
    last = as_of_value(end_day).date()
    d_lo, d_hi = (first - dt.date(1970, 1, 1)).days, (last - dt.date(1970, 1, 1)).days
    us = _micros(F.col("fetch_date"))
    floor_day = F.floor(us / F.lit(DAY_MICROS)).cast("bigint")
    exact = (us % F.lit(DAY_MICROS)) == 0
    ceil_day = floor_day + F.when(exact, 0).otherwise(1)
    parts = F.concat(
        F.transform(F.sequence(ceil_day, floor_day + 1), lambda d: F.struct(d.alias("d"), F.lit(True).alias("last"))),
        F.transform(F.sequence(ceil_day + 1, floor_day + 2), lambda d: F.struct(d.alias("d"), F.lit(False).alias("last"))))
    window_lo = dt.datetime.combine(first, dt.time()) - dt.timedelta(days=2)
    window_hi = dt.datetime.combine(last, dt.time())
    score = F.col("score").cast("bigint")
    sums = (fetched(tables.social, ts_lit(window_lo), ts_lit(window_hi))
            .filter(F.col("crypto_id").isNotNull())
            .select("crypto_id", score.alias("score"), F.inline(parts))
            .filter(F.col("d").between(d_lo, d_hi))
            .groupBy("crypto_id", "d")
            .agg(F.sum(F.when(F.col("last"), F.col("score"))).alias("score_last"),
                 F.sum(F.when(~F.col("last"), F.col("score"))).alias("score_prev")))
    grid = tables.assets.select("crypto_id", F.explode(F.sequence(F.lit(d_lo), F.lit(d_hi))).alias("d"))
    return (grid.withColumn("d", F.col("d").cast("bigint"))
            .join(sums, ["crypto_id", "d"], "left")
            .select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "crypto_id",
                    percent_change(F.col("score_last"), F.col("score_prev")).alias("change")))
