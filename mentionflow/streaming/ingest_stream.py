"""Continuous ingest of broker records: the consumer loop as a streaming query.

Records arrive as a stream (a Kafka topic, or files with the broker record
layout) and only subscribed topics are kept, with a stream-static semi join to
the source list. Each micro-batch then runs the batch ingest plan against the
stored tables as they stand after all earlier batches:

* the stored tables are the base tables plus the store's other batches, so a URL
  stored by an earlier batch counts as stored and new ids continue after every
  id written so far; stored URLs are looked up in an index that each batch
  extends, so a batch reads only the parts that its own URLs fall into;
* a record already ingested by an earlier batch (a redelivery) is skipped, by
  an anti join with the ledger of ingested offsets, which has one bit for each;
  no streaming state is kept, so nothing grows in executor memory and no URL is
  ever forgotten;
* the batch's news rows, social rows, rejects and offsets are each written
  as partition ``batch_id`` of their table. Spark commits the batch's offsets
  only after ``foreachBatch`` returns, and a batch that is replayed after a
  failure overwrites its own partitions, so every row is written once;
* after a batch that wrote rows, a trailing-window metrics snapshot is appended
  (also as partition ``batch_id``); a run that finds no records waiting at
  start-up appends one idle snapshot.

Back-pressure is set on the source (``maxFilesPerTrigger`` or
``maxOffsetsPerTrigger``). Run one writer per store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow import schemas
from mentionflow.operators import records
from mentionflow.operators.items import NEWS, SOCIAL, SOURCES, Mappings
from mentionflow.plans import rollup
from mentionflow.plans.hourly import hourly_totals
from mentionflow.plans.ingest import IngestInputs, IngestPlan, next_id
from mentionflow.sources import store as st
from mentionflow.sources.tables import MentionTables


def record_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                  options: dict | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Broker records as a stream, from the earliest offset, in the broker layout.

    ``fmt="kafka"`` reads a broker (needs the Kafka connector; ``options``
    name the servers and topics). Any file format reads a folder of record
    files with the same columns.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*records.RECORD_COLUMNS)
    reader = reader.format(fmt).schema(schemas.RECORD_DDL)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(_listable(spark, path)).select(*records.RECORD_COLUMNS)


def _listable(spark: SparkSession, path: str) -> str:
    """``path`` as the file source can list it: a single file becomes a one-name glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def finish(query: StreamingQuery) -> None:
    """Wait for the query's end, and raise what stopped it if something did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: What a partition's second, third... batch adds to the number of its first one.
LATER_RUN = 1 << 20


@dataclass
class StreamIngest:
    """One continuous ingest from a record stream into a store."""

    store: st.TableStore
    base: MentionTables
    sources: DataFrame
    lexicon: DataFrame | None
    url_prefix: str
    checkpoint: str
    page_cut: bool = True
    refresh_as_of: dt.datetime | None = None
    window_hours: float = 24
    #: Tables to fill. With only one of them, the records of the other's topics are left for another
    #: job, and no snapshot is taken.
    targets: tuple[str, ...] = (NEWS, SOCIAL)
    #: How each topic's pages become rows; add an entry to ingest a further source.
    mappings: Mappings = field(default_factory=lambda: dict(SOURCES))
    #: Batches with records, new or not, that this object has run.
    batches_run: int = 0

    def tables(self, but_batch: int | None = None) -> MentionTables:
        return st.StoredTables(self.base, self.store).mention_tables(but_batch)

    def index_stored_urls(self) -> None:
        """Build the URL index from all stored rows, once per store."""
        if self.store.exists(st.URLS):
            return
        tables = {NEWS: self.tables().news, SOCIAL: self.tables().social}
        urls = [df.select(F.lit(name).alias("target"), "url") for name, df in tables.items()]
        self.store.index_urls(reduce(DataFrame.unionByName, urls), st.BASE_BATCH)

    def new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records, each once, minus those an earlier batch ingested."""
        return records.unread(records.distinct_records(batch), self.store.read(st.RECORDS, but_batch=batch_id))

    def fill_hours(self) -> None:
        """Store the hourly totals of all mentions stored so far, once per store; later ingests add theirs."""
        if not self.store.exists(st.HOURS):
            stored = self.tables()
            self.store.write_batch(st.HOURS, hourly_totals(stored.news, stored.social), st.BASE_BATCH)

    def plan(self, recs: DataFrame, batch_id: int) -> IngestPlan:
        stored = self.tables(but_batch=batch_id)
        indexed = partial(self.store.stored_urls, but_batch=batch_id) if self.store.exists(st.URLS) else None
        inputs = IngestInputs(records=recs, sources=self.sources, assets=self.base.assets,
                              stored_news=stored.news, stored_social=stored.social,
                              lexicon=self.lexicon, url_prefix=self.url_prefix, mappings=self.mappings,
                              stored_urls=indexed)
        return IngestPlan(inputs, subscribe=False, targets=self.targets)

    def write_rows(self, plan: IngestPlan, batch_id: int) -> int:
        """Write the batch's table rows and rejects; returns the number of rows stored."""
        for target in self.targets:
            self.store.write_batch(target, plan.rows(target, page_cut=self.page_cut), batch_id)
        new = {target: self.store.read(target).where(F.col(st.BATCH) == batch_id) for target in self.targets}
        if self.store.exists(st.URLS):
            self.store.index_urls(reduce(DataFrame.unionByName, [
                rows.select(F.lit(target).alias("target"), "url") for target, rows in new.items()]), batch_id)
        if self.store.exists(st.HOURS):
            none = {name: self.store.read(name).limit(0) for name in (NEWS, SOCIAL)}
            added = none | new
            self.store.write_batch(st.HOURS, hourly_totals(added[NEWS], added[SOCIAL]), batch_id)
        rejects = plan.rejects() if self.page_cut else plan.lenient_rejects()
        self.store.write_batch(st.REJECTS, rejects, batch_id)
        return sum(rows.count() for rows in new.values())

    def refresh(self, batch_id: int, idle: bool = False) -> None:
        """Append a metrics snapshot over the tables as they stand after ``batch_id``.

        A batch's snapshot is its partition ``batch_id``, replaced if the batch
        is replayed. Idle snapshots and those of batch jobs take negative
        partitions, one per refresh, so a later batch never overwrites them.
        """
        tables = self.tables()
        as_of = self.refresh_as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        metrics = self.store.read(st.METRICS)
        if idle or batch_id < 0:
            partition = self.store.next_job(st.METRICS)
            first = next_id(metrics)
        else:
            partition = batch_id
            first = next_id(metrics.where(F.col(st.BATCH) != batch_id))
        snapshot = rollup.metrics_snapshot(tables, as_of, self.window_hours, first_id=first)
        self.store.write_batch(st.METRICS, snapshot, partition)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        recs = self.new_records(batch, batch_id).checkpoint()
        written = self.write_rows(self.plan(recs, batch_id), batch_id)
        self.store.write_batch(st.RECORDS, records.offset_bitmaps(recs), batch_id)
        if written and len(self.targets) > 1:
            self.refresh(batch_id)
        if not batch.isEmpty():
            self.batches_run += 1

    def subscribed(self, records_df: DataFrame) -> DataFrame:
        """Records of the topics in the source list (a semi join to the small list).

        A job for one table leaves the topics that may fill another one to that one's job.
        """
        topics = (self.sources.select(F.col("name").alias("topic"))
                  .where(F.col("topic").isNotNull()).distinct())
        others = [topic for topic, layouts in self.mappings.items() if {x.target for x in layouts} - {*self.targets}]
        topics = topics.where(~F.col("topic").isin(others))
        return records_df.join(topics, "topic", "left_semi")

    def run_batch(self, records_df: DataFrame) -> int:
        """Ingest a batch of records as the store's next batch; returns the rows stored.

        This is the batch job over the same store: a record an earlier run
        ingested is skipped, so a rerun over the same records stores nothing.
        """
        self.create_tables()
        batch_id = self.store.next_job(st.RECORDS)
        recs = self.new_records(self.subscribed(records_df), batch_id).checkpoint()
        written = self.write_rows(self.plan(recs, batch_id), batch_id)
        self.store.write_batch(st.RECORDS, records.offset_bitmaps(recs), batch_id)
        if written and len(self.targets) > 1:
            self.refresh(batch_id)
        return written

    def create_tables(self) -> None:
        for name in st.APPEND_TABLES:
            if name not in st.DERIVED:
                self.store.create(name)

    def start(self, stream: DataFrame, available_now: bool = True, number: Callable[[int], int] = int,
              checkpoint: str | None = None) -> StreamingQuery:
        """Start the ingest of a stream; ``number`` turns the query's batch number into the store's."""
        self.create_tables()
        self.index_stored_urls()
        writer = (self.subscribed(stream).writeStream
                  .foreachBatch(lambda batch, batch_id: self.process_batch(batch, number(batch_id)))
                  .option("checkpointLocation", checkpoint or self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_available(self, stream: DataFrame) -> int:
        """Ingest every record waiting now; returns the number of batches run.

        When nothing was waiting, an idle snapshot is appended, as the consumer
        refreshes the rollup on its first empty poll.
        """
        before = self.batches_run
        finish(self.start(stream))
        if self.batches_run == before:
            self.refresh(0, idle=True)
        return self.batches_run - before

    def catch_up(self, stream: DataFrame, partitions: list[int]) -> None:
        """Ingest what is waiting in one broker partition after another, each as one batch.

        ``stream`` must not limit the records per batch. Each partition has its
        own checkpoint, so a run that was stopped goes on with the partition it
        was at. The store's batch of a partition's first run has its number;
        later runs add multiples of ``LATER_RUN``.
        """
        for partition in sorted(partitions):
            finish(self.start(stream.where(F.col("partition") == partition),
                              number=lambda run, first=partition: run * LATER_RUN + first,
                              checkpoint=f"{self.checkpoint}/partition-{partition}"))

    def last_snapshot(self) -> DataFrame:
        """The most recent metrics snapshot in the store."""
        metrics = self.store.read(st.METRICS)
        last = metrics.select(F.max_by(st.BATCH, "id")).scalar()
        return metrics.where(F.col(st.BATCH) == last).drop(st.BATCH)
