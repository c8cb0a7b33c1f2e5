"""Reading the stored tables and inputs from a folder of Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reads are lazy, so Catalyst prunes columns and pushes time filters down to the
scan; nothing here triggers a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow import schemas


#: Partition column of mention tables that are stored by the UTC day of ``fetch_date``.
FETCH_DAY = "fetch_day"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def pin_utc(spark: SparkSession) -> None:
    """Evaluate times in UTC: every stored time is UTC, and dates and time bounds follow it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, ``<base_dir>/<name>.parquet``, in a UTC session."""
    pin_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_typed(spark: SparkSession, base_dir: str, name: str, ddl: str) -> DataFrame:
    """Read a table and cast it to the engine's column layout (same names)."""
    df = read_table(spark, base_dir, name)
    cols = [c.strip().split(" ", 1) for c in ddl.split(", ")]
    return df.selectExpr(*[f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in cols])


@dataclass(frozen=True)
class MentionTables:
    """The three tables every dashboard query reads."""

    assets: DataFrame
    news: DataFrame
    social: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "MentionTables":
        return cls(
            assets=read_table(spark, base_dir, "cryptocurrencies"),
            news=read_table(spark, base_dir, "news_mentions"),
            social=read_table(spark, base_dir, "social_mentions"),
        )


def fetched(mentions: DataFrame, since: Column | None = None, until: Column | None = None) -> DataFrame:
    """The mentions fetched from ``since`` to ``until``, both included.

    Of a table stored by day, only the folders of these days are read.
    """
    for bound, holds in ((since, Column.__ge__), (until, Column.__le__)):
        if bound is not None:
            mentions = mentions.where(holds(F.col("fetch_date"), bound))
            if FETCH_DAY in mentions.columns:
                mentions = mentions.where(holds(F.col(FETCH_DAY), F.to_date(bound)))
    return mentions


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records stored as a Parquet table with the Kafka record layout."""
    return read_typed(spark, base_dir, "messages", schemas.RECORD_DDL)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
