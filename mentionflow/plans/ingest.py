"""Batch ingest of broker records into the news and social tables.

The job follows the crawl consumer: subscribe to the topics of the source
list, decode each record, route by topic, map each page item to a row, check it
against the table rules and the asset list, keep the first copy of each URL,
score its text and give it a new id. Rejected records and items are kept with
a reason instead of being printed and lost.

Two storage rules are offered. ``page_cut=True`` is the consumer's own: the
first failing item of a page, a duplicate URL included, drops itself and the
rest of that page. ``page_cut=False`` rejects each failing item alone.

The decoded records, the checked items and the item ledger are each written
once to the shared checkpoint folder; every later step reads them from there, so
each record is decoded and each item mapped once, and a lost executor recomputes
little.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import checks, dedup, items, records, sentiment
from mentionflow.operators.items import NEWS, SOCIAL
from mentionflow.sources.tables import read_table


@dataclass
class IngestInputs:
    records: DataFrame
    sources: DataFrame
    assets: DataFrame
    stored_news: DataFrame
    stored_social: DataFrame
    lexicon: DataFrame | None = None
    url_prefix: str = items.DEFAULT_POST_URL_PREFIX
    #: How each topic's pages become rows; records of other topics are rejected.
    mappings: items.Mappings = field(default_factory=lambda: dict(items.SOURCES))
    #: Finds which distinct URLs a table holds, from an index; without it the table's URLs are scanned.
    stored_urls: Callable[[str, DataFrame], DataFrame] | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, url_prefix: str | None = None) -> "IngestInputs":
        sources = read_table(spark, tables_dir, "crawl_sources")
        return cls(records=read_table(spark, tables_dir, "messages"),
                   sources=sources,
                   assets=read_table(spark, tables_dir, "cryptocurrencies"),
                   stored_news=read_table(spark, tables_dir, "news_mentions"),
                   stored_social=read_table(spark, tables_dir, "social_mentions"),
                   lexicon=read_table(spark, tables_dir, "lexicon"),
                   url_prefix=url_prefix or post_url_prefix(sources))


def post_url_prefix(sources: DataFrame, topic: str = "Reddit") -> str:
    """Scheme and host of the forum's search endpoint: stored post links live there.

    The source list is configuration; one row reaches the driver.
    """
    row = (sources.where(F.col("name") == topic)
           .select(F.concat(F.parse_url("url", F.lit("PROTOCOL")), F.lit("://"),
                            F.parse_url("url", F.lit("HOST"))).alias("p"))
           .orderBy("p").limit(1).collect())
    return row[0]["p"] if row and row[0]["p"] else items.DEFAULT_POST_URL_PREFIX


def _static_reason() -> Column:
    return (F.when(~F.col("has_currency"), F.lit("no_currency"))
            .when(F.col("bad_item"), F.lit("bad_item"))
            .when(F.col("reason").isNotNull(), F.col("reason"))
            .when(~F.col("known"), F.lit("unknown_asset"))
            .when(F.col("stored_url"), F.lit("duplicate_url")))


class IngestPlan:
    """All stages of one batch ingest over a set of broker records."""

    def __init__(self, inputs: IngestInputs, subscribe: bool = True,
                 targets: tuple[str, ...] = (NEWS, SOCIAL)):
        self.inputs = inputs
        self.targets = targets
        self.subscribe = subscribe

    @cached_property
    def subscribed(self) -> DataFrame:
        recs = self.inputs.records
        return records.subscribe(recs, self.inputs.sources) if self.subscribe \
            else records.distinct_records(recs)

    @cached_property
    def decoded(self) -> DataFrame:
        return records.decode(self.subscribed).checkpoint()

    @cached_property
    def pages(self) -> DataFrame:
        return items.explode_pages(self.decoded, self.inputs.mappings)

    def checked(self, target: str) -> DataFrame:
        """Every page item for ``target`` with the outcome of its row and asset checks; reads no stored mention."""
        mapped = items.map_items(self.pages, target, self.inputs.url_prefix, self.inputs.mappings)
        validated = checks.validate_news(mapped) if target == NEWS else checks.validate_social(mapped)
        return checks.known_assets(validated, self.inputs.assets).withColumn("target", F.lit(target))

    @cached_property
    def ledger(self) -> dict[str, DataFrame]:
        """Every page item per target, with its static reject reason, checkpointed."""
        stored = {NEWS: self.inputs.stored_news, SOCIAL: self.inputs.stored_social}
        out = {}
        for target in self.targets:
            checked = self.checked(target).checkpoint()
            urls = dedup.candidate_urls(checked)
            hits = (self.inputs.stored_urls(target, urls) if self.inputs.stored_urls
                    else dedup.stored_url_hits(urls, stored[target]))
            marked = dedup.mark_stored(checked, hits)
            out[target] = (marked.withColumn("static_reason", _static_reason())
                           .withColumn("static_fail", F.col("static_reason").isNotNull())
                           .checkpoint())
        return out

    @cached_property
    def cut(self) -> DataFrame:
        """Page-cut outcome of every item of all targets, checkpointed.

        The targets' rows, their sentiment inputs and the rejects read it, so
        it is computed once.
        """
        cols = ["target", "topic", "partition", "offset", "timestamp", "pos", "url",
                "static_fail", "static_reason"]
        rows = reduce(DataFrame.unionByName, [self.ledger[t].select(*cols) for t in self.targets])
        return dedup.cut_pages(rows).checkpoint()

    def candidates(self, target: str) -> DataFrame:
        """Valid items with a known asset: the input of per-item URL dedup."""
        led = self.ledger[target]
        return led.where(F.col("has_currency") & ~F.col("bad_item") & F.col("reason").isNull()
                         & F.col("known"))

    def lenient_kept(self, target: str) -> DataFrame:
        """Items kept when each failing item is rejected alone."""
        return dedup.first_copies(self.candidates(target).where(~F.col("stored_url")))

    def kept(self, target: str, page_cut: bool = True) -> DataFrame:
        if not page_cut:
            return self.lenient_kept(target)
        keys = self.cut.where(F.col("kept") & (F.col("target") == target)).select(*items.ITEM_KEY)
        return self.ledger[target].join(keys, items.ITEM_KEY, "left_semi")

    def record_rejects(self) -> DataFrame:
        """Records that give no items at all: undecodable, of an unknown topic, or too deep or large to read."""
        reason = (F.when(F.col("status") != "ok", F.col("status"))
                  .when(~F.col("topic").isin(*self.inputs.mappings), F.lit("unknown_topic"))
                  .when(F.col("is_object") & F.col("doc").isNull(), F.lit("unreadable_json")))
        return (self.decoded.select("topic", "partition", "offset", F.lit(None).cast("int").alias("pos"),
                                    reason.alias("reason"))
                .where(F.col("reason").isNotNull()))

    def rejects(self) -> DataFrame:
        """One row per rejected record or page item, with its reason (page-cut rule)."""
        item_rows = (self.cut.where(~F.col("kept"))
                     .select("topic", "partition", "offset", "pos",
                             F.when(F.col("pos") > F.col("cut"), F.lit("after_error"))
                             .when(F.col("dup_fail"), F.lit("duplicate_url"))
                             .otherwise(F.col("static_reason")).alias("reason")))
        return self.record_rejects().unionByName(item_rows)

    def lenient_rejects(self) -> DataFrame:
        """Rejected records and items when each failing item is rejected alone."""
        rows = self.record_rejects()
        for target in self.targets:
            kept = self.lenient_kept(target).select(*items.ITEM_KEY)
            part = (self.ledger[target].join(kept, items.ITEM_KEY, "left_anti")
                    .select("topic", "partition", "offset", "pos",
                            F.coalesce(F.col("static_reason"), F.lit("duplicate_url")).alias("reason")))
            rows = rows.unionByName(part)
        return rows

    def rows(self, target: str, page_cut: bool = True, first_id: Column | None = None,
             created_at: Column | None = None) -> DataFrame:
        """The rows this run appends to ``target``, with scores and new ids, and the item that each comes from."""
        kept = self.kept(target, page_cut)
        if self.inputs.lexicon is not None:
            scored = sentiment.score_texts(kept, items.ITEM_KEY, "scored_text", self.inputs.lexicon)
        else:
            scored = kept.withColumn("sentiment_score", F.lit(None).cast("decimal(5,4)"))
        stored = self.inputs.stored_news if target == NEWS else self.inputs.stored_social
        ids = assign_ids(scored, stored, first_id)
        created = created_at if created_at is not None else F.current_timestamp()
        if target == NEWS:
            return ids.select(
                "id", "crypto_id", "fetch_date", "article_id", "url", "headline", "content",
                "sentiment_score", "author", F.lit(None).cast("int").alias("read_count"),
                "published_date", created.alias("created_at"), *items.ITEM_KEY)
        return ids.select(
            "id", "crypto_id", "fetch_date", "post_id", "subreddit", "url", "title", "content",
            "score", "comment_count", "sentiment_score", F.lit(True).alias("is_post"), "author",
            "created_at", *items.ITEM_KEY)


def next_id(stored: DataFrame) -> Column:
    """One past the largest stored id, as a scalar subquery (1 for an empty table)."""
    return stored.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint") + 1).scalar()


def assign_ids(kept: DataFrame, stored: DataFrame, first_id: Column | None = None) -> DataFrame:
    """New ids after the stored ones, increasing in arrival order.

    The rows are range-partitioned and sorted by arrival key; each partition's
    ids then start at its own index shifted into the high bits, so ids are
    unique and increasing without a single-partition window. Gaps are allowed.
    The sort key is unique, so a retried task reproduces the same ids.
    """
    base = first_id if first_id is not None else next_id(stored)
    ordered = kept.orderBy(*[F.col(c) for c in dedup.ARRIVAL])
    return ordered.withColumn("id", base + F.monotonically_increasing_id())


def cross_asset_urls(plan: IngestPlan) -> DataFrame:
    """URLs that searches attribute to several assets, and the asset that keeps each.

    Per (target, url): the candidates plus any stored row with that URL; one
    row when they carry at least two distinct asset ids. The stored row's asset
    wins, else the first candidate's in arrival order.
    """
    out = None
    for target, stored in ((NEWS, plan.inputs.stored_news), (SOCIAL, plan.inputs.stored_social)):
        cand = (plan.candidates(target).where(F.col("url").isNotNull())
                .select("url", "crypto_id", dedup.arrival_key().alias("_arrival")))
        urls = cand.select("url").distinct()
        held = (stored.select("url", F.col("crypto_id").alias("stored_id"), F.col("id").alias("_sid"))
                .join(urls, "url", "left_semi")
                .groupBy("url").agg(F.min_by("stored_id", "_sid").alias("stored_id"),
                                    F.collect_set("stored_id").alias("stored_ids")))
        per_url = (cand.groupBy("url")
                   .agg(F.count(F.lit(1)).alias("items"),
                        F.min_by("crypto_id", "_arrival").alias("first_id"),
                        F.collect_set("crypto_id").alias("ids")))
        joined = per_url.join(held, "url", "left")
        ids = F.array_union(F.col("ids"), F.coalesce(F.col("stored_ids"), F.array().cast("array<int>")))
        part = (joined.select(F.lit(target).alias("target"), "url",
                              F.size(F.array_compact(ids)).cast("bigint").alias("assets"),
                              F.col("items").cast("bigint").alias("items"),
                              F.when(F.col("stored_ids").isNotNull(), F.col("stored_id"))
                              .otherwise(F.col("first_id")).alias("kept_crypto_id"))
                .where(F.col("assets") >= 2))
        out = part if out is None else out.unionByName(part)
    return out
