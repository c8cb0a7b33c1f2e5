"""Row checks against the stored tables' rules.

Each mapped item gets a ``reason`` (NULL when it may be stored) so rejects can
be counted and quarantined instead of failing a whole batch. Lengths are in
characters, as the table columns declare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.schemas import NEWS_LIMITS, SOCIAL_LIMITS

# ISO-8601 date or date-time with an optional UTC offset; the offset is dropped.
ISO_DATETIME = (r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
                r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def local_timestamp(text: Column) -> Column:
    """The date-time written in ``text`` with any offset dropped, not applied."""
    local = F.regexp_extract(text, ISO_DATETIME, 1)
    value = local.try_cast("timestamp_ntz").cast("timestamp")
    return F.when(text.isNotNull() & text.rlike(ISO_DATETIME), value)


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for column, limit in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))
    return cond


def validate_news(mapped: DataFrame) -> DataFrame:
    """Add ``published_date``, ``fetch_date`` and the first failing ``reason``."""
    published = local_timestamp(F.col("published_text"))
    reason = (F.when(F.col("article_id").isNull(), F.lit("not_null"))
              .when(_too_long(NEWS_LIMITS), F.lit("too_long"))
              .when(F.col("published_text").isNotNull() & published.isNull(), F.lit("bad_timestamp")))
    return (mapped.withColumn("published_date", published)
            .withColumn("fetch_date", F.col("timestamp"))
            .withColumn("reason", reason))


def validate_social(mapped: DataFrame) -> DataFrame:
    reason = (F.when(F.col("post_id").isNull(), F.lit("not_null"))
              .when(_too_long(SOCIAL_LIMITS), F.lit("too_long")))
    return mapped.withColumn("fetch_date", F.col("timestamp")).withColumn("reason", reason)


def known_assets(items: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``known``: the asset id is NULL or present in the asset table.

    The asset ids form a dimension; the left join is planned as a broadcast
    when its size allows and as a shuffle join otherwise.
    """
    ids = assets.select("crypto_id").where(F.col("crypto_id").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    return (items.join(ids, "crypto_id", "left")
            .withColumn("known", F.col("crypto_id").isNull() | F.col("_hit").isNotNull())
            .drop("_hit"))
