"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.session import scratch_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Parquet files of rows that each hold megabytes: a row group ends after a few of them, not after a hundred.
FEW_ROWS_TOGETHER = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1",
                     "parquet.block.size.row.check.min": "1"}


@contextmanager
def batches_of(spark: SparkSession, size: int | None) -> Iterator[None]:
    """Queries run inside hand Python workers at most about ``size`` bytes at a time; None leaves the session's limit.

    The executor builds a batch outside its heap before it sends it, so large ones take memory there too.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    try:
        if size is not None:
            spark.conf.set(limit, str(size))
        yield
    finally:
        spark.conf.set(limit, before)


def saved(df: DataFrame, name: str, large_rows: bool = False, batch_bytes: int | None = None) -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and the
    result is computed once however often it is used. With ``large_rows``, tasks
    that write or read it hold a few rows at a time. ``batch_bytes`` limits what
    Python workers get at once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with batches_of(spark, batch_bytes):
        df.write.options(**FEW_ROWS_TOGETHER if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(ids: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a stored list of ids for broadcast if it has at most ``rows`` rows (about 16 MB); else leave it."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among ``ids``, with all their columns."""
    dropped = saved(ids.select(key).distinct(), "dropped")
    return docs.join(sent_if_small(dropped), key, "left_anti").select(*docs.columns)
