"""Time parameters of the queries.

Every dashboard query is evaluated "as of" a reference time. A literal keeps the
time bounds constant-foldable, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def as_of_value(as_of) -> dt.datetime:
    """Normalise an as-of argument to a naive UTC ``datetime``.

    ``None`` means now, which is what a live dashboard asks for.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    return dt.datetime.fromisoformat(text)


def ts_lit(value) -> Column:
    """A timestamp literal (UTC session) for an as-of argument."""
    return F.lit(as_of_value(value).isoformat(sep=" ")).cast("timestamp")


def minus_hours(value, hours: float) -> Column:
    return ts_lit(as_of_value(value) - dt.timedelta(hours=hours))


def plus_hours(value, hours: float) -> Column:
    return ts_lit(as_of_value(value) + dt.timedelta(hours=hours))


def crawl_boundary(ts: dt.datetime, step_hours: int = 12) -> dt.datetime:
    """The latest multiple of ``step_hours`` since midnight not after ``ts``."""
    midnight = dt.datetime(ts.year, ts.month, ts.day)
    steps = int((ts - midnight).total_seconds() // (step_hours * 3600))
    return midnight + dt.timedelta(hours=steps * step_hours)


def fetch_span(news: DataFrame, social: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest ``fetch_date`` over both mention tables.

    Tables stored by day are read for their first and last day only; others are
    scanned for this one column. Two small rows reach the driver.
    """
    def span(df: DataFrame) -> DataFrame:
        if "fetch_day" in df.columns:
            days = df.agg(F.min("fetch_day"), F.max("fetch_day")).first()
            df = df.where(F.col("fetch_day").isin(*days)) if days[0] else df
        return df.agg(F.min("fetch_date").alias("lo"), F.max("fetch_date").alias("hi"))

    # Epoch microseconds travel to the driver, so no local time zone is involved.
    row = (span(news).unionByName(span(social))
           .agg(F.unix_micros(F.min("lo")).alias("lo"), F.unix_micros(F.max("hi")).alias("hi"))
           .collect()[0])
    return from_micros(row["lo"]), from_micros(row["hi"])


def from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(micros))


def report_time(news: DataFrame, social: DataFrame, step_hours: int = 12) -> dt.datetime:
    """Reference time of a scheduled report: the start of the latest crawl cycle.

    Crawls run every ``step_hours`` from midnight UTC, so the report time is the
    latest such boundary not after the newest fetched mention.
    """
    return crawl_boundary(fetch_span(news, social)[1], step_hours)
