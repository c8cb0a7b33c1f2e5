"""Stored tables that jobs write to: a folder of Parquet datasets.

The asset table is written whole. The news, social, metrics and quarantine
tables are appended to, one ``batch`` folder per write. A write replaces only
its own folder, so a job that is retried after a lost executor or a crash
replaces its earlier output instead of adding to it, and a reader can leave out
the batch being written.

Mentions lie in a folder per UTC day of ``fetch_date`` inside their batch, and
their files also say which page item each row comes from. The index of stored
URLs has a folder per range of URL hashes, so a batch that asks for a few URLs
reads a few folders instead of the column of every stored row.

``StoredTables`` combines a folder of tables given read-only (such as an export
of an existing database) with such a store: readers see the union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mentionflow import schemas
from mentionflow.sources.tables import FETCH_DAY, MentionTables, folder_exists, read_table

#: How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

BATCH = "batch"
#: Number of the batch that holds what came from the read-only tables.
BASE_BATCH = -(1 << 62)

ASSETS = "cryptocurrencies"
NEWS = "news_mentions"
SOCIAL = "social_mentions"
METRICS = "crypto_metrics"
REJECTS = "ingest_rejects"
RECORDS = "ingested_records"
URLS = "url_index"
HOURS = "hourly_metrics"

#: Folders of URL hashes in the URL index.
URL_BUCKETS = 256

#: Tables derived from all stored mentions; each ingest extends those that are there.
DERIVED = (URLS, HOURS)

# Column layout of each appendable table, without its partition columns.
APPEND_TABLES = {
    NEWS: schemas.NEWS_DDL,
    SOCIAL: schemas.SOCIAL_DDL,
    METRICS: schemas.METRICS_DDL,
    REJECTS: schemas.REJECTS_DDL,
    RECORDS: "topic STRING, partition INT, bucket BIGINT, offsets BINARY, last_offset BIGINT",
    URLS: "target STRING, url STRING",
    HOURS: schemas.HOURLY_DDL,
}

# Partition columns inside a batch, and how each follows from the row.
INNER_PARTITIONS = {
    NEWS: (f"{FETCH_DAY} DATE", "to_date(fetch_date)"),
    SOCIAL: (f"{FETCH_DAY} DATE", "to_date(fetch_date)"),
    URLS: ("bucket INT", f"CAST(pmod(xxhash64(url), {URL_BUCKETS}) AS INT)"),
}

# Further columns in the files, which only some readers ask for.
EXTRA_COLUMNS = {NEWS: schemas.ITEM_DDL, SOCIAL: schemas.ITEM_DDL}


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


class TableStore:
    """A folder holding one Parquet dataset per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return folder_exists(self.spark, self.path(name))

    def create(self, name: str) -> None:
        """Create an empty appendable table when it is missing."""
        if not self.exists(name):
            self.empty(name)

    def _ddl(self, name: str, extra: bool = False) -> str:
        parts = [APPEND_TABLES[name], EXTRA_COLUMNS.get(name) if extra else None, f"{BATCH} BIGINT",
                 INNER_PARTITIONS[name][0] if name in INNER_PARTITIONS else None]
        return ", ".join(p for p in parts if p)

    def empty(self, name: str) -> None:
        """Leave the table with its columns and no rows (Spark's overwrite of the folder).

        One file without rows keeps the columns, so that any reader finds them.
        """
        ddl = ", ".join(p for p in (APPEND_TABLES[name], EXTRA_COLUMNS.get(name)) if p)
        inner = f"/{INNER_PARTITIONS[name][0].split(' ')[0]}={NO_VALUE}" if name in INNER_PARTITIONS else ""
        none = self.spark.createDataFrame([], _schema(ddl))
        none.withColumn(BATCH, F.lit(0)).write.mode("overwrite").partitionBy(BATCH).parquet(self.path(name))
        none.write.parquet(f"{self.path(name)}/{BATCH}={NO_VALUE}{inner}")

    def read(self, name: str, but_batch: int | None = None, with_items: bool = False) -> DataFrame:
        """The table's rows, optionally without those of one batch, which is being written.

        A stream's batches count up from 0, batch jobs down from -1. One writer
        runs at a time, so all other batches are complete. ``with_items`` adds
        the page item that each mention comes from.
        """
        schema = _schema(self._ddl(name, with_items))
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if but_batch is None else df.where(F.col(BATCH) != but_batch)

    def write_batch(self, name: str, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as ``batch``, replacing any earlier write of it."""
        cols = schemas.column_names(APPEND_TABLES[name])
        cols += [c for c in schemas.column_names(EXTRA_COLUMNS.get(name, "")) if c in rows.columns]
        rows = rows.select(*cols)
        path = f"{self.path(name)}/{BATCH}={batch}"
        if name not in INNER_PARTITIONS:
            rows.write.mode("overwrite").parquet(path)
            return
        column, value = INNER_PARTITIONS[name]
        column = column.split(" ")[0]
        rows.withColumn(column, F.expr(value)).write.mode("overwrite").partitionBy(column).parquet(path)

    def index_urls(self, urls: DataFrame, batch: int) -> None:
        """Add ``(target, url)`` rows to the URL index as ``batch``."""
        found = urls.where(F.col("url").isNotNull())
        self.write_batch(URLS, found.repartition(F.expr(INNER_PARTITIONS[URLS][1])), batch)

    def stored_urls(self, target: str, urls: DataFrame, but_batch: int | None = None) -> DataFrame:
        """Those of the distinct ``urls`` that the index has for ``target``.

        Only the folders that these URLs fall into are read. Their numbers, at
        most ``URL_BUCKETS``, pass through the driver.
        """
        touched = [r[0] for r in urls.select(F.expr(INNER_PARTITIONS[URLS][1])).distinct().collect()]
        known = self.read(URLS, but_batch).where(F.col("bucket").isin(touched) & (F.col("target") == target))
        return known.select("url").join(urls, "url", "left_semi").distinct()

    def stored_items(self) -> DataFrame:
        """The page item that each appended mention comes from, with its batch, table, id, asset and URL."""
        parts = [self.read(name, with_items=True).select(
            BATCH, F.lit(name).alias("target"), "topic", "partition", "offset", "pos",
            F.col(item_id).alias("item_id"), "crypto_id", "url") for name, item_id in ((NEWS, "article_id"), (SOCIAL, "post_id"))]
        return parts[0].unionByName(parts[1])

    def next_batch(self, name: str) -> int:
        """One past the largest stream batch written to the table (0 when there is none)."""
        top = self.read(name).select(F.max(BATCH)).first()[0]
        return 0 if top is None else max(int(top), -1) + 1

    def next_job(self, name: str) -> int:
        """The number of the next batch job that writes to the table: -1, -2 and so on."""
        low = self.read(name).select(F.min(BATCH)).first()[0]
        return min(0 if low is None else int(low), 0) - 1

    def read_assets(self) -> DataFrame:
        return self.spark.read.schema(_schema(schemas.ASSETS_DDL)).parquet(self.path(ASSETS))


@dataclass
class StoredTables:
    """Read-only base tables plus the rows a store has appended to them."""

    base: MentionTables
    store: TableStore

    def _with_appended(self, base: DataFrame, name: str, but_batch: int | None) -> DataFrame:
        appended = self.store.read(name, but_batch).drop(BATCH)
        if FETCH_DAY not in base.columns:
            base = base.withColumn(FETCH_DAY, F.to_date("fetch_date"))
        return base.select(*appended.columns).unionByName(appended)

    def news(self, but_batch: int | None = None) -> DataFrame:
        return self._with_appended(self.base.news, NEWS, but_batch)

    def social(self, but_batch: int | None = None) -> DataFrame:
        return self._with_appended(self.base.social, SOCIAL, but_batch)

    def mention_tables(self, but_batch: int | None = None) -> MentionTables:
        return MentionTables(assets=self.base.assets, news=self.news(but_batch), social=self.social(but_batch))


def setup_tables(store: TableStore, seed: DataFrame, reseed: bool = True) -> DataFrame:
    """Create missing tables and reseed the asset table from ``seed``.

    The seed gives ``crypto_id``, ``symbol`` and ``name``; every asset is
    active and stamped with the run time. The fact and snapshot tables refer to
    the assets, so reseeding leaves them empty, as a cascading truncate does.
    """
    for name in APPEND_TABLES:
        if reseed and name in (NEWS, SOCIAL, METRICS):
            store.empty(name)
        else:
            store.create(name)
    assets = seed.select(F.col("crypto_id").cast("int"), F.col("symbol").cast("string"),
                         F.col("name").cast("string"), F.current_timestamp().alias("created_at"),
                         F.lit(True).alias("is_active"))
    if reseed or not store.exists(ASSETS):
        assets.write.mode("overwrite").parquet(store.path(ASSETS))
    return store.read_assets()


def load_base(spark: SparkSession, tables_dir: str) -> MentionTables:
    """The stored tables of a folder, read-only."""
    return MentionTables(assets=read_table(spark, tables_dir, ASSETS),
                         news=read_table(spark, tables_dir, NEWS),
                         social=read_table(spark, tables_dir, SOCIAL))


def append_snapshot(store: TableStore, snapshot_of) -> DataFrame:
    """Append one metrics snapshot as a new batch and return the rows appended.

    ``snapshot_of(first_id)`` builds the snapshot rows with ids from
    ``first_id``; ids continue after every id in the table, and earlier
    snapshots stay as they are.
    """
    store.create(METRICS)
    batch = store.next_job(METRICS)
    existing = store.read(METRICS)
    first = existing.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint") + 1).first()[0]
    store.write_batch(METRICS, snapshot_of(first), batch)
    return store.read(METRICS).where(F.col(BATCH) == batch).drop(BATCH)
