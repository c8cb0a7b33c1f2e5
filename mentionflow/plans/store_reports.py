"""Jobs that write the stored tables, over a folder of tables.

Each function writes into a fresh store under the shared checkpoint folder
(the given folder is read-only) and returns the rows the job left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.timecol import report_time
from mentionflow.plans import rollup
from mentionflow.session import scratch_dir
from mentionflow.sources import store as st
from mentionflow.sources.tables import FETCH_DAY, MentionTables, read_table


def setup_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables and reseed the assets from the folder's asset rows."""
    store = st.TableStore(spark, scratch_dir(spark, "setup"))
    return st.setup_tables(store, read_table(spark, tables_dir, "cryptocurrencies"))


def metrics_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rollup at the report time, appended to a snapshot table."""
    base = st.load_base(spark, tables_dir)
    as_of = report_time(base.news, base.social)
    store = st.TableStore(spark, scratch_dir(spark, "rollup"))
    return st.append_snapshot(store, lambda first: rollup.metrics_snapshot(base, as_of, first_id=first))


def stored_by_day(tables: MentionTables, store: st.TableStore) -> MentionTables:
    """Write both mention tables into the store by the UTC day of ``fetch_date``; returns them read from there.

    Rows are dealt by ``fetch_date``, so a busy day is written by several tasks
    and each file covers a short time. Repeated, it replaces its own rows.
    """
    for name, rows in ((st.NEWS, tables.news), (st.SOCIAL, tables.social)):
        store.write_batch(name, rows.repartitionByRange("fetch_date"), st.BASE_BATCH)
    return MentionTables(assets=tables.assets, news=store.read(st.NEWS).drop(st.BATCH),
                         social=store.read(st.SOCIAL).drop(st.BATCH))


def store_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored mentions by fetch day; one row per table and day."""
    stored = stored_by_day(st.load_base(spark, tables_dir), st.TableStore(spark, scratch_dir(spark, "by-day")))
    days = [rows.groupBy(F.lit(name).alias("target"), F.col(FETCH_DAY).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("fetch_date").alias("first_fetch"), F.max("fetch_date").alias("last_fetch"))
            for name, rows in ((st.NEWS, stored.news), (st.SOCIAL, stored.social))]
    return days[0].unionByName(days[1])
