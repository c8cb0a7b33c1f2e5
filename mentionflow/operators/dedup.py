"""URL uniqueness: first copy wins, per target table, against stored rows too.

Arrival order is record ``timestamp``, then ``topic``, ``partition``,
``offset``, and the item's ``pos`` within its page. NULL URLs never collide.

The first copy of a URL is found with a grouped ``min`` over the arrival key,
which Spark aggregates partially on the map side, so a URL repeated across a
third of all items still reaches the shuffle as one row per task. Items then
join their URL's winner; a hot URL there is split by adaptive skew-join
handling because the winner side holds one row per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]
ARRIVAL = ["timestamp", "topic", "partition", "offset", "pos"]


def arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def candidate_urls(items: DataFrame) -> DataFrame:
    return items.select("url").where(F.col("url").isNotNull()).distinct()


def stored_url_hits(urls: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the distinct ``urls`` that the stored table already holds.

    The stored table is scanned for its ``url`` column only and semi-joined to
    the batch's URLs, so only matches leave the scan side.
    """
    return (stored.select("url").where(F.col("url").isNotNull())
            .join(urls, "url", "left_semi").distinct())


def mark_stored(items: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``stored_url``: the item's URL is among ``hits``, the stored ones of its target table."""
    return (items.join(hits.withColumn("stored_url", F.lit(True)), "url", "left")
            .withColumn("stored_url", F.coalesce(F.col("stored_url"), F.lit(False))))


def first_copies(candidates: DataFrame) -> DataFrame:
    """Candidates kept under first-copy-wins: NULL URLs plus the first of each URL.

    ``candidates`` must already exclude items whose URL is stored.
    """
    with_key = candidates.withColumn("_arrival", arrival_key())
    winners = (with_key.where(F.col("url").isNotNull())
               .groupBy("target", "url").agg(F.min("_arrival").alias("_first")))
    return (with_key.join(winners, ["target", "url"], "left")
            .where(F.col("url").isNull() | (F.col("_arrival") == F.col("_first")))
            .drop("_arrival", "_first"))


def cut_pages(items: DataFrame) -> DataFrame:
    """Apply the first-failure page cut, with duplicates of kept items as failures.

    ``items`` holds every page item with ``target``, ``url`` and
    ``static_fail`` (a failure that does not depend on other items, a stored
    URL included). Taking items in arrival order, an item also fails when an
    already kept item of the same target has its URL; the first failing item of
    a record drops itself and the rest of that record.

    Whether an item is a duplicate depends on whether an earlier copy was cut,
    so the cut of each record is found as a fixed point. Each round recomputes
    every record's cut from the previous round's kept items. Every item depends
    only on items before it, so a round settles at least one more link of each
    dependency chain and the rounds stop when no cut moves: after at most one
    round per contested item, and in practice after a few, as long chains of
    pages that each take a URL from the next are rare. Only items whose URL
    occurs more than once among the uncut candidates take part; every other
    record keeps its static cut. Each round's cuts are checkpointed so the
    lineage stays short.

    Returns ``items`` with ``cut`` (first dropped position of the record, NULL
    when nothing is dropped), ``kept`` and ``dup_fail`` (the item is the first
    failure of its record because its URL was taken earlier in the batch).
    """
    rec = Window.partitionBy(*RECORD_KEY)
    base = items.withColumn("static_cut", F.min(F.when(F.col("static_fail"), F.col("pos"))).over(rec))
    uncut = base.where((F.col("static_cut").isNull() | (F.col("pos") < F.col("static_cut")))
                       & F.col("url").isNotNull())
    repeated = (uncut.groupBy("target", "url").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("target", "url"))
    contested = (uncut.join(repeated, ["target", "url"], "left_semi")
                 .select(*RECORD_KEY, "pos", "target", "url", "static_cut",
                         arrival_key().alias("_arrival"))
                 .checkpoint())
    static_cuts = contested.select(*RECORD_KEY, "static_cut").distinct()
    cuts = static_cuts.select(*RECORD_KEY, F.col("static_cut").alias("cut"))

    while True:
        state = contested.join(cuts, RECORD_KEY)
        kept = state.where(F.col("cut").isNull() | (F.col("pos") < F.col("cut")))
        winners = kept.groupBy("target", "url").agg(F.min("_arrival").alias("_first"))
        dups = (state.join(winners, ["target", "url"])
                .where(F.col("_first") < F.col("_arrival"))
                .groupBy(*RECORD_KEY).agg(F.min("pos").alias("dup_cut")))
        new_cuts = (static_cuts.join(dups, RECORD_KEY, "left")
                    .select(*RECORD_KEY, F.least("static_cut", "dup_cut").alias("cut"))
                    .checkpoint())
        moved = (new_cuts.join(cuts.withColumnRenamed("cut", "_old"), RECORD_KEY)
                 .where(~F.col("cut").eqNullSafe(F.col("_old"))).limit(1).count())
        cuts = new_cuts
        if moved == 0:
            break

    final = base.join(cuts.withColumnRenamed("cut", "_dyn_cut"), RECORD_KEY, "left")
    cut = F.when(F.col("_dyn_cut").isNotNull() | F.col("static_cut").isNotNull(),
                 F.least("_dyn_cut", "static_cut"))
    return (final.withColumn("cut", cut)
            .withColumn("kept", F.col("cut").isNull() | (F.col("pos") < F.col("cut")))
            .withColumn("dup_fail", (F.col("pos") == F.col("cut")) & ~F.col("static_fail"))
            .drop("_dyn_cut", "static_cut"))
