"""Broker records: subscription, de-duplication, decoding and offsets.

A record is identified by ``(topic, partition, offset)``. A broker may deliver
the same record twice; copies are identical, so one is kept per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.jsontext import decode_payload

RECORD_KEY = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record key (repeated deliveries collapse)."""
    return records.select(*RECORD_COLUMNS).dropDuplicates(RECORD_KEY)


def subscribe(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Records of the topics named in the source list, exact name match, each once.

    The source list is configuration (a handful of rows), so the semi join is
    planned as a broadcast by its size.
    """
    topics = sources.select(F.col("name").alias("topic")).where(F.col("topic").isNotNull()).distinct()
    return distinct_records(records.join(topics, "topic", "left_semi"))


def decode(records: DataFrame) -> DataFrame:
    """Add ``status``, ``is_object`` and the object of each record as a ``VARIANT`` ``doc``.

    ``status`` is ``null_value``, ``bad_utf8``, ``blank``, ``bad_json``,
    ``json_null`` or ``ok``. ``doc`` is NULL for other values than objects, and
    for an object that a ``VARIANT`` cannot hold.
    """
    decoded = records.withColumn("_d", decode_payload(F.col("value")))
    return decoded.select(*[c for c in records.columns if c != "value"],
                          F.col("_d.status").alias("status"),
                          F.col("_d.is_object").alias("is_object"),
                          F.try_parse_json("_d.text").alias("doc"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode status per distinct record (the registered result)."""
    return decode(distinct_records(records)).select(
        "topic", "partition", "offset", "timestamp", "status", "is_object")


def committed_offsets(subscribed: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: one past the largest offset read.

    Offsets come from the subscription alone, whatever became of the records,
    so a restart from them neither skips nor re-reads a record.
    """
    return (subscribed.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset")))


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """Which offsets were read: one bit each, in one row per topic partition and 32,768 offsets.

    Offsets may have gaps, and records may come in any order. ``last_offset`` is
    the largest offset in the row.
    """
    return (records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
                 F.max("offset").alias("last_offset")))


def unread(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records whose offset has no bit in ``ledger``, which holds rows of ``offset_bitmaps``."""
    place = F.bitmap_bit_position(F.col("r.offset"))
    byte = F.conv(F.hex(F.substring(F.col("l.offsets"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return records.alias("r").join(
        ledger.select("topic", "partition", "bucket", "offsets").alias("l"),
        (F.col("r.topic") == F.col("l.topic")) & (F.col("r.partition") == F.col("l.partition"))
        & (F.bitmap_bucket_number(F.col("r.offset")) == F.col("l.bucket"))
        & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_anti")


def after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records at or past the committed offset of their partition.

    ``offsets`` has one row per topic partition, so it is small next to the
    records; partitions never committed are read from their start.
    """
    return (records.join(offsets, ["topic", "partition"], "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))
