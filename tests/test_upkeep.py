"""Upkeep of the stored tables, on small made-up rows and on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import upkeep
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import read_table
from tests.conftest import duck, duck_rows, spark_rows

DAYS = [dt.datetime(2030, 1, d) for d in range(1, 10)]


def test_later_copies_of_an_article_go(spark):
    rows = [(1, "a", DAYS[3]), (2, "a", DAYS[1]), (3, "a", DAYS[1]), (4, "b", DAYS[0]), (5, " ", DAYS[0]), (6, " ", DAYS[0]), (7, None, DAYS[0])]
    news = spark.createDataFrame(rows, "id LONG, article_id STRING, fetch_date TIMESTAMP")
    assert spark_rows(upkeep.repeated_articles(news)) == [(1, "a", 2), (3, "a", 2)]


def test_posts_take_the_latest_values(spark):
    posts = spark.createDataFrame([(1, "u", DAYS[2], 5, 6), (2, "v", DAYS[5], 1, 1), (3, None, DAYS[0], 1, 1)],
                                  "id LONG, url STRING, fetch_date TIMESTAMP, score INT, comment_count INT")
    copies = [("u", DAYS[1], 99, 99), ("u", DAYS[3], 7, None), ("u", DAYS[4], None, None), ("v", DAYS[5], 9, 9), (None, DAYS[8], 9, 9)]
    fetched = spark.createDataFrame([(u, t, t, "Reddit", 0, k, 0, s, c) for k, (u, t, s, c) in enumerate(copies)],
                                    "url STRING, fetch_date TIMESTAMP, timestamp TIMESTAMP, topic STRING, partition INT, offset LONG, "
                                    "pos INT, score INT, comment_count INT")
    assert spark_rows(upkeep.refreshed_scores(posts, fetched)) == [(1, 7, 6, DAYS[4])]


def test_reports_change_only_stored_rows(spark, sf_dir):
    con = duck(sf_dir)
    removed = spark_rows(upkeep.merge_repeated_articles_report(spark, sf_dir))
    assert len(removed) == duck_rows(con, "SELECT count(*) - count(DISTINCT article_id) FROM news_mentions WHERE trim(article_id) <> ''")[0][0]
    ids = [r[0] for r in spark_rows(upkeep.refresh_post_scores_report(spark, sf_dir))]
    stored = {r[0] for r in duck_rows(con, "SELECT id FROM social_mentions")}
    assert ids and len(ids) == len(set(ids)) and set(ids) <= stored


def test_changed_tables_are_in_the_named_store(spark, odd_dir):
    """The new tables hold the old rows with the changes alone, and a second run finds nothing to remove."""
    news, posts = (read_table(spark, odd_dir, name) for name in (st.NEWS, st.SOCIAL))
    store = st.TableStore(spark, scratch_dir(spark, "upkeep"))
    removed = upkeep.merge_repeated_articles(news, store)
    left = store.read(st.NEWS).select(*news.columns)
    gone = news.join(removed, "id", "left_semi")
    assert removed.count() > 0 and spark_rows(left.unionByName(gone.select(*news.columns))) == spark_rows(news)
    assert upkeep.repeated_articles(left).count() == 0
    with pytest.raises(ValueError):
        upkeep.merge_repeated_articles(left, store)

    chosen = posts.where("url IS NOT NULL").orderBy("id").limit(1).select("url", "fetch_date")
    later = chosen.select("url", (F.col("fetch_date") + F.expr("INTERVAL 1 DAY")).alias("fetch_date"), F.lit("Reddit").alias("topic"),
                          F.lit(0).alias("partition"), F.lit(0).alias("offset"), F.lit(0).alias("pos"), F.lit(-7).alias("score"),
                          F.lit(None).cast("int").alias("comment_count")).withColumn("timestamp", F.col("fetch_date"))
    changed = {r.id for r in upkeep.refresh_post_scores(posts, later, store).collect()}
    now = store.read(st.SOCIAL).select(*posts.columns)
    assert changed and spark_rows(now) == spark_rows(
        posts.withColumn("score", F.when(F.col("id").isin(changed), -7).otherwise(F.col("score"))))
