"""Dealing documents into shards of near equal size by fixed virtual slots.

Each record is hashed by its key into one of a few thousand slots. A record
never changes its slot; a versioned map says which shard holds each slot. To
rebalance, only the map is edited, so few records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved

SLOTS = 8192
MAP_SCHEMA = "version INT, virtual_slot INT, shard INT, slot_bytes LONG, slot_rows LONG, rows_before LONG"


def with_slots(df: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, which depends on the key alone. A null key has a slot like any other."""
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))


def slot_totals(df: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of each slot in use: at most as many entries as there are slots."""
    rows = (df.groupBy("virtual_slot")
            .agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect())
    return sorted((r.virtual_slot, r.b, r.n) for r in rows)


def assign(totals: list[tuple[int, int, int]], shards: int,
           previous: dict[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """A shard for each slot.

    Without a previous map, the largest slots are dealt first, each to the
    lightest shard. With one, slots stay where they are, except that shards
    more than ``tolerance`` above the mean hand slots to the lightest shard.
    """
    load = [0] * shards
    placed: dict[int, int] = {}
    size = {s: b for s, b, _ in totals}
    for slot, b, _ in totals:
        if previous and previous.get(slot, shards) < shards:
            placed[slot] = previous[slot]
            load[previous[slot]] += b
    light = [(b, s) for s, b in enumerate(load)]
    heapq.heapify(light)
    for slot, b, _ in sorted(totals, key=lambda t: (-t[1], t[0])):
        if slot not in placed:
            total, shard = heapq.heappop(light)
            placed[slot], load[shard] = shard, total + b
            heapq.heappush(light, (load[shard], shard))
    if previous:
        mean = sum(load) / shards
        for slot in sorted(placed, key=lambda s: (-size[s], s)):
            home, target = placed[slot], min(range(shards), key=lambda s: (load[s], s))
            if load[home] > mean * (1 + tolerance) and load[target] + size[slot] < load[home]:
                load[home] -= size[slot]
                load[target] += size[slot]
                placed[slot] = target
    return placed


def slot_map(spark: SparkSession, totals: list[tuple[int, int, int]], placed: dict[int, int],
             version: int) -> DataFrame:
    """The map as a table: one row per slot, with the rows of its shard that lie in earlier slots."""
    before: dict[int, int] = {}
    rows = []
    for slot, b, n in totals:
        shard = placed[slot]
        rows.append((version, slot, shard, b, n, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + n
    return spark.createDataFrame(rows, MAP_SCHEMA)


def shard_records(df: DataFrame, key: str, shards: int, previous: dict[int, int] | None = None,
                  version: int = 1, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Give each row its shard and its place there; returns the rows and the stored map.

    ``df`` needs the key and ``size`` (bytes). Places in a shard run from 0
    without gaps, by slot and then by key; rows with equal keys are ordered by
    size and their place among equal rows is arbitrary.
    """
    slotted = saved(with_slots(df, key, slots), "slotted")
    totals = slot_totals(slotted)
    shard_map = saved(slot_map(df.sparkSession, totals, assign(totals, shards, previous), version), "slot-map")
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, "size")
    # The map has one row per slot, so it is small enough to broadcast at any input size.
    dealt = (slotted.withColumn("_row", F.row_number().over(in_slot) - 1)
             .join(F.broadcast(shard_map.select("virtual_slot", "shard", "rows_before")), "virtual_slot")
             .withColumn("slot", F.col("rows_before") + F.col("_row")).drop("_row", "rows_before"))
    return dealt, shard_map


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near equal bytes.

    One row per document: its size (UTF-8 bytes of the text plus 16), the
    text's CRC-32, its shard, and its place in the shard. A null text counts as
    an empty one. An empty table gives an empty result.
    """
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt, _ = shard_records(docs, "doc_id", shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
