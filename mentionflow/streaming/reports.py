"""Continuous-ingest results over a folder of tables, one function per result.

Each function streams every record of ``<tables_dir>/messages.parquet`` through
the continuous ingest into a fresh store under the shared checkpoint folder,
with the folder's tables as the read-only stored tables, and returns what the
stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.timecol import report_time
from mentionflow.plans.ingest import post_url_prefix
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import FETCH_DAY, read_table, table_path
from mentionflow.streaming.ingest_stream import LATER_RUN, StreamIngest, record_stream


def build_ingest(spark: SparkSession, tables_dir: str, root: str) -> StreamIngest:
    """A continuous ingest of the folder's records into a store at ``root``."""
    base = st.load_base(spark, tables_dir)
    sources = read_table(spark, tables_dir, "crawl_sources")
    return StreamIngest(store=st.TableStore(spark, f"{root}/tables"), base=base, sources=sources,
                        lexicon=read_table(spark, tables_dir, "lexicon"),
                        url_prefix=post_url_prefix(sources), checkpoint=f"{root}/checkpoint",
                        refresh_as_of=report_time(base.news, base.social))


def streamed(spark: SparkSession, tables_dir: str) -> StreamIngest:
    """Run the continuous ingest over every record that the folder holds now."""
    ingest = build_ingest(spark, tables_dir, scratch_dir(spark, "stream-ingest"))
    ingest.run_available(record_stream(spark, "parquet", table_path(tables_dir, "messages")))
    return ingest


def stream_ingest_news_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed(spark, tables_dir).store.read(st.NEWS).drop(st.BATCH, FETCH_DAY)


def stream_ingest_social_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed(spark, tables_dir).store.read(st.SOCIAL).drop(st.BATCH, FETCH_DAY)


def stream_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed(spark, tables_dir).store.read(st.REJECTS).drop(st.BATCH)


def stream_metrics_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed(spark, tables_dir).last_snapshot()


def stream_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on the broker's partitions one by one; every row that each partition's batch wrote.

    Stored rows name their item, asset and URL, rejects their reason.
    """
    ingest = build_ingest(spark, tables_dir, scratch_dir(spark, "stream-batches"))
    # One row per broker partition, so a short list.
    partitions = [r[0] for r in read_table(spark, tables_dir, "messages").select("partition").distinct().collect()]
    ingest.catch_up(record_stream(spark, "parquet", table_path(tables_dir, "messages")), partitions)
    batch = (F.col(st.BATCH) % LATER_RUN).cast("int").alias("batch")
    stored = ingest.store.stored_items().select(
        batch, "target", "topic", "offset", "pos", "crypto_id", "url", F.lit(None).cast("string").alias("reason"))
    rejects = ingest.store.read(st.REJECTS).select(
        batch, F.lit("rejects").alias("target"), "topic", "offset", "pos", F.lit(None).cast("int").alias("crypto_id"),
        F.lit(None).cast("string").alias("url"), "reason")
    return stored.unionByName(rejects)
