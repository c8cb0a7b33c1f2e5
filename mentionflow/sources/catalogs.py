"""Crawl configuration: the tracked-asset list, the source list, and requests.

Both lists are small configuration tables. A request is built for every pair
of a source and a listed asset; the response of a request is tagged with the
requested asset's id and published to the topic named after its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.jsontext import tag_objects
from mentionflow.schemas import RECORD_DDL
from mentionflow.sources.tables import folder_exists


def asset_catalog(crawl_assets: DataFrame) -> DataFrame:
    """One row per entry of the crawler's asset list, in list order, fields as given."""
    return (crawl_assets
            .select(F.posexplode("cryptocurrencies").alias("pos", "entry"))
            .select(F.col("pos").cast("int").alias("pos"),
                    F.col("entry.id").alias("id"),
                    F.col("entry.name").alias("name"),
                    F.col("entry.symbol").alias("symbol")))


def form_encode(text: Column) -> Column:
    """Form encoding of UTF-8 text: ``A-Za-z0-9_.-~`` kept, space as ``+``, the rest ``%XX``.

    Spark's ``url_encode`` keeps ``*`` and escapes ``~``, so those two are swapped back.
    """
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def crawl_requests(sources: DataFrame, crawl_assets: DataFrame) -> DataFrame:
    """One search request per source and listed asset: url + ``&q=`` + encoded name.

    The source list is configuration of a few rows; it is attached to every
    listed asset as one array (a scalar subquery) and exploded, giving exactly
    one row per (source, entry).
    """
    source_list = sources.select(F.collect_list(F.struct("name", "url"))).scalar()
    entries = crawl_assets.select(F.posexplode("cryptocurrencies").alias("pos", "entry"))
    return (entries
            .select("pos", "entry", F.explode(source_list).alias("src"))
            .select(F.col("src.name").alias("topic"), F.col("pos").cast("int").alias("pos"),
                    F.col("entry.id").alias("crypto_id"),
                    F.concat(F.col("src.url"), F.lit("&q="), form_encode(F.col("entry.name")))
                    .alias("request_url")))


def crawl_publish(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag each fetched response that holds a JSON object with its request's asset id.

    Responses join requests on the exact URL; a response may match several
    requests (one name listed under two ids). The request list holds one row
    per source and listed asset, so the join broadcasts it by its size.
    ``value`` is the body object with ``currency`` set to the id (any earlier
    ``currency`` is replaced), as JSON text; bodies that are not one JSON object
    give no row.
    """
    joined = responses.join(requests.select("topic", "crypto_id", "request_url"), "request_url")
    tagged = joined.select("topic", "crypto_id", "request_url", "fetched_at",
                           tag_objects(F.col("body"), F.col("crypto_id")).alias("value"))
    return tagged.where(F.col("value").isNotNull())


def publish(records: DataFrame, fmt: str = "kafka", path: str | None = None,
            options: dict | None = None, partitions: int = 6) -> None:
    """Write tagged responses as broker records of their source's topic.

    ``fmt="kafka"`` sends ``(topic, value)`` to a broker (needs the Kafka
    connector). Any file format appends records in the broker layout to
    ``path``: the fetch time is the record time, and offsets rise with it, from
    past the largest one there. Records of one time share a partition, so their
    offsets keep them in order of topic, asset (none last), request and body.
    Run one publisher per folder.
    """
    value = F.encode(F.col("value"), "UTF-8").alias("value")
    if fmt == "kafka":
        records.select("topic", value).write.options(**(options or {})).format("kafka").save()
        return
    spark = records.sparkSession
    first = 0
    if folder_exists(spark, path):
        known = spark.read.options(**(options or {})).format(fmt).schema(RECORD_DDL).load(path)
        first = known.select(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    (records.orderBy("fetched_at", "topic", F.asc_nulls_last("crypto_id"), "request_url", "value")
     .select("topic", F.expr(f"pmod(xxhash64(fetched_at), {partitions})").cast("int").alias("partition"),
             (F.monotonically_increasing_id() + first).alias("offset"), F.col("fetched_at").alias("timestamp"), value)
     .write.options(**(options or {})).mode("append").format(fmt).save(path))
