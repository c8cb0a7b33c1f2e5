"""Upkeep of the stored mention tables: repeated articles, and outdated post scores.

Each job finds the rows to change, writes the table anew with the changes into the
store that the caller names, and returns the changes. The given table stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators.dedup import arrival_key
from mentionflow.operators.items import SOCIAL
from mentionflow.plans.ingest import IngestInputs, IngestPlan
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import read_table


def repeated_articles(news: DataFrame) -> DataFrame:
    """(id, article_id, kept_id): stored copies of an article beside its first one.

    The first is the one fetched earliest, then the one with the lowest id. Rows
    without an article id (null, empty, blank) are copies of nothing.
    """
    named = news.where(F.col("article_id").rlike(r"\S")).select("id", "article_id", "fetch_date")
    first = (named.groupBy("article_id").agg(F.count(F.lit(1)).alias("copies"), F.min_by("id", F.struct("fetch_date", "id")).alias("kept_id"))
             .where("copies > 1"))
    return named.join(first, "article_id").where("id <> kept_id").select("id", "article_id", "kept_id")


def refreshed_scores(posts: DataFrame, copies: DataFrame) -> DataFrame:
    """(id, score, comment_count, refreshed_at): stored posts with the latest values fetched after them.

    ``copies`` are valid fetched posts. A value that no later copy has stays.
    """
    latest = arrival_key()
    fetched = copies.where(F.col("url").isNotNull()).select("url", latest.alias("at"), F.col("fetch_date").alias("refreshed_at"),
                                                            F.col("score").alias("new_score"), F.col("comment_count").alias("new_count"))

    def newest(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("at")))

    return (posts.select("id", "url", "fetch_date", "score", "comment_count").join(fetched, "url").where("fetch_date < refreshed_at")
            .groupBy("id").agg(F.coalesce(newest("new_score"), F.first("score")).alias("score"),
                               F.coalesce(newest("new_count"), F.first("comment_count")).alias("comment_count"),
                               F.max("refreshed_at").alias("refreshed_at")))


def replace_table(store: st.TableStore, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as the whole table ``name`` of a store that has none yet, so no table is read and replaced at once."""
    if store.exists(name):
        raise ValueError(f"{store.path(name)} is there already; name a store without {name}")
    store.write_batch(name, rows.repartitionByRange("fetch_date"), st.BASE_BATCH)


def merge_repeated_articles(news: DataFrame, store: st.TableStore) -> DataFrame:
    """Write ``news`` without later copies of an article into ``store``; return the rows left out."""
    removed = repeated_articles(news).checkpoint()
    replace_table(store, st.NEWS, news.join(removed.select("id"), "id", "left_anti"))
    return removed


def refresh_post_scores(posts: DataFrame, copies: DataFrame, store: st.TableStore) -> DataFrame:
    """Write ``posts`` with the values of later fetches into ``store``; return the posts that later fetches held."""
    changes = refreshed_scores(posts, copies).checkpoint()
    new = changes.select("id", F.struct("score", "comment_count").alias("new"))
    values = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in ("score", "comment_count")}
    replace_table(store, st.SOCIAL, posts.join(new, "id", "left").withColumns(values).drop("new"))
    return changes


def merge_repeated_articles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the folder's news of repeated articles, into a fresh store; the rows removed."""
    return merge_repeated_articles(read_table(spark, tables_dir, st.NEWS), st.TableStore(spark, scratch_dir(spark, "merged")))


def refresh_post_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the folder's posts up to date from its records, in a fresh store; the posts that later fetches held."""
    copies = (IngestPlan(IngestInputs.load(spark, tables_dir), subscribe=False).checked(SOCIAL)
              .where(F.col("has_currency") & ~F.col("bad_item") & F.col("reason").isNull()))
    return refresh_post_scores(read_table(spark, tables_dir, st.SOCIAL), copies, st.TableStore(spark, scratch_dir(spark, "refreshed")))
