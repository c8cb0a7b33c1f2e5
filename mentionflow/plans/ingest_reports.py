"""Ingest stages and jobs over a folder of tables, one function per result.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Stages that
describe the records alone read every record of ``messages``; the ingest jobs
read only the topics of the source list, as the consumer subscribes to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import checks, items, records, sentiment, sentiment_rules
from mentionflow.operators.items import NEWS, SOCIAL
from mentionflow.plans import dashboard, sql
from mentionflow.plans.hourly import merged
from mentionflow.plans.ingest import IngestInputs, IngestPlan, assign_ids, cross_asset_urls
from mentionflow.plans.reports import _load
from mentionflow.session import scratch_dir
from mentionflow.sources import catalogs
from mentionflow.sources.store import BATCH, HOURS, RECORDS, REJECTS
from mentionflow.sources.tables import FETCH_DAY, read_table
from mentionflow.streaming.ingest_stream import StreamIngest, record_stream
from mentionflow.streaming.reports import build_ingest

ITEM_KEY = items.ITEM_KEY


def _plan(spark: SparkSession, tables_dir: str, subscribe: bool) -> IngestPlan:
    return IngestPlan(IngestInputs.load(spark, tables_dir), subscribe=subscribe)


def asset_catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogs.asset_catalog(read_table(spark, tables_dir, "crawl_assets"))


def crawl_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogs.crawl_requests(read_table(spark, tables_dir, "crawl_sources"),
                                   read_table(spark, tables_dir, "crawl_assets"))


def crawl_publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tagged responses as records of their topics, and return them."""
    requests = crawl_requests_report(spark, tables_dir)
    tagged = catalogs.crawl_publish(read_table(spark, tables_dir, "responses"), requests).checkpoint()
    catalogs.publish(tagged, "parquet", scratch_dir(spark, "published"))
    return tagged


def subscribe_topics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.subscribe(read_table(spark, tables_dir, "messages"),
                             read_table(spark, tables_dir, "crawl_sources"))


def decode_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_messages(read_table(spark, tables_dir, "messages"))


def committed_offsets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to read on after an ingest: past the records whose rows are stored."""
    read = ingested(spark, tables_dir).store.read(RECORDS)
    return records.committed_offsets(read.select("topic", "partition", F.col("last_offset").alias("offset")))


def explode_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.explode_items(_plan(spark, tables_dir, False).decoded)


def _normalized(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    plan = _plan(spark, tables_dir, False)
    return items.normalized(plan.pages, topic, plan.inputs.url_prefix)


def normalize_nyt_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir, "NYTimes")


def normalize_guardian_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir, "TheGuardian")


def normalize_reddit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir, "Reddit")


def _valid_rows(plan: IngestPlan, target: str) -> DataFrame:
    return plan.checked(target).where(F.col("has_currency") & ~F.col("bad_item"))


def validate_news_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_rows(_plan(spark, tables_dir, False), NEWS).select(
        "topic", "partition", "offset", "pos", "crypto_id", "article_id", "url", "headline",
        "content", "author", "scored_text", "published_date", "fetch_date", "reason")


def validate_social_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_rows(_plan(spark, tables_dir, False), SOCIAL).select(
        "topic", "partition", "offset", "pos", "crypto_id", "post_id", "subreddit", "url", "title",
        "content", "score", "comment_count", "author", "created_at", "is_post", "scored_text",
        "fetch_date", "reason")


def check_asset_fk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir, False)
    return checks.known_assets(items.explode_items(plan.decoded), plan.inputs.assets).select(
        "topic", "partition", "offset", "pos", "crypto_id", "known")


def dedup_news_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir, False).lenient_kept(NEWS).select(*ITEM_KEY, "crypto_id", "url")


def dedup_social_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir, False).lenient_kept(SOCIAL).select(*ITEM_KEY, "crypto_id", "url")


def cut_page_at_first_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_plan(spark, tables_dir, False).cut.where(F.col("kept"))
            .select(*ITEM_KEY, "target", "url"))


def assign_ids_and_defaults_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir, False)
    out = None
    for target, stored in ((NEWS, plan.inputs.stored_news), (SOCIAL, plan.inputs.stored_social)):
        part = assign_ids(plan.kept(target), stored).select(*ITEM_KEY, "target", "id")
        out = part if out is None else out.unionByName(part)
    return out


def ingested(spark: SparkSession, tables_dir: str, *targets: str, page_cut: bool = True,
             mappings: items.Mappings = items.SOURCES) -> StreamIngest:
    """Run the batch ingest of the folder's records into a new store, for ``targets`` or for all tables.

    The job appends the rows, quarantines what it rejects, and last lists the
    records it has read; run again over the same store, it adds nothing.
    """
    ingest = build_ingest(spark, tables_dir, scratch_dir(spark, "ingest"))
    ingest.page_cut, ingest.targets, ingest.mappings = page_cut, targets or ingest.targets, mappings
    ingest.run_batch(read_table(spark, tables_dir, "messages"))
    return ingest


def ingest_news_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested(spark, tables_dir, NEWS).store.read(NEWS).drop(BATCH, FETCH_DAY)


def ingest_social_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested(spark, tables_dir, SOCIAL).store.read(SOCIAL).drop(BATCH, FETCH_DAY)


def ingest_news_lenient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested(spark, tables_dir, NEWS, page_cut=False).store.read(NEWS).drop(BATCH, FETCH_DAY)


def ingest_social_lenient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested(spark, tables_dir, SOCIAL, page_cut=False).store.read(SOCIAL).drop(BATCH, FETCH_DAY)


def ingest_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested(spark, tables_dir).store.read(REJECTS).drop(BATCH)


def ingest_added_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with the blog search as a further source; one row per stored item, of any source.

    Its pages come in the layout of any other source, so each page's items are
    mapped by what the page holds and go to that layout's table.
    """
    blogs = {"Blogroll": (items.ARTICLE_DOCS, items.ARTICLE_RESULTS, items.POST_LISTING)}
    store = ingested(spark, tables_dir, mappings=items.SOURCES | blogs).store
    return store.stored_items().select(*ITEM_KEY, "target", "item_id", "crypto_id", "url")


def hourly_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals per asset, filled from the stored mentions and extended by an ingest of all records."""
    ingest = build_ingest(spark, tables_dir, scratch_dir(spark, "hourly"))
    ingest.fill_hours()
    ingest.run_batch(read_table(spark, tables_dir, "messages"))
    return merged(ingest.store.read(HOURS), ["crypto_id", "hour"])


def crawl_cycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fetched responses to their topics, read them back, and store their articles and posts.

    The topics are a folder of records that lasts: a stream reads on from where
    the last run ended. One row per mention added.
    """
    root = scratch_dir(spark, "crawl")
    tagged = catalogs.crawl_publish(read_table(spark, tables_dir, "responses"), crawl_requests_report(spark, tables_dir))
    catalogs.publish(tagged, "parquet", f"{root}/topics")
    ingest = build_ingest(spark, tables_dir, root)
    ingest.run_available(record_stream(spark, "parquet", f"{root}/topics"))
    added = [ingest.store.read(name).select(F.lit(name).alias("target"), F.col(item_id).alias("item_id"), "crypto_id", "url",
                                            F.col(title).alias("title"), "fetch_date")
             for name, item_id, title in ((NEWS, "article_id", "headline"), (SOCIAL, "post_id", "title"))]
    return added[0].unionByName(added[1])


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per topic and reason, with the number of distinct records among them."""
    return (rejects.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("topic", "partition", "offset").alias("records")))


def ingest_reject_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_summary(ingest_rejects_report(spark, tables_dir))


def cross_asset_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_asset_urls(_plan(spark, tables_dir, False))


def score_headlines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score of every newspaper item's headline text."""
    plan = _plan(spark, tables_dir, False)
    texts = _valid_rows(plan, NEWS).select(*ITEM_KEY, "scored_text")
    return sentiment.score_texts(texts, ITEM_KEY, "scored_text", plan.inputs.lexicon)


def score_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score of every forum post's ``title + '. ' + body``."""
    plan = _plan(spark, tables_dir, False)
    texts = _valid_rows(plan, SOCIAL).select(*ITEM_KEY, "scored_text")
    return sentiment.score_texts(texts, ITEM_KEY, "scored_text", plan.inputs.lexicon)


def rescore_stored_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mentions with their sentiment recomputed from the given lexicon."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    news = read_table(spark, tables_dir, "news_mentions")
    social = read_table(spark, tables_dir, "social_mentions")
    news_scored = sentiment.score_texts(
        news.select("id", F.coalesce("headline", F.lit("")).alias("_text")), ["id"], "_text", lexicon)
    social_scored = sentiment.score_texts(
        social.select("id", F.concat(F.coalesce("title", F.lit("")), F.lit(". "),
                                     F.coalesce("content", F.lit(""))).alias("_text")),
        ["id"], "_text", lexicon)
    return (news_scored.select(F.lit("news_mentions").alias("target"), "id", "sentiment_score")
            .unionByName(social_scored.select(F.lit("social_mentions").alias("target"), "id",
                                              "sentiment_score")))


def sentiment_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored headline and post scored by the rules and words of the ``sentiment_words`` table."""
    post = F.concat(F.coalesce("title", F.lit("")), F.lit(". "), F.coalesce("content", F.lit("")))
    texts = [read_table(spark, tables_dir, name).select(F.lit(name).alias("target"), "id", text.alias("text"))
             for name, text in ((NEWS, F.col("headline")), (SOCIAL, post))]
    return sentiment_rules.score_by_rules(texts[0].unionByName(texts[1]), ["target", "id"], "text",
                                          read_table(spark, tables_dir, "sentiment_words"))


def summary_after_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-asset summary over stored mentions plus this run's ingested rows.

    The records are ingested as one batch into a store under the shared
    checkpoint folder (the folder's own tables stay read-only), and the summary
    then reads the stored tables together with what was appended.
    """
    tables, _, as_of = _load(spark, tables_dir)
    return dashboard.asset_summary(ingested(spark, tables_dir).tables(), as_of)


def ingest_sql(name: str) -> str:
    """The DuckDB statement for a crawl or subscription result (no JSON parsing involved)."""
    return sql.load(name)
