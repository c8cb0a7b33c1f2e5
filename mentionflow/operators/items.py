"""Search pages to items, and items to table rows.

Routing is by exact topic name. A page layout keeps its items under a fixed
path; every element of that array is one item, whatever it holds. Items are
read from a ``VARIANT``, which tells a missing key (SQL NULL) from a JSON
``null`` (a variant null), as the source handlers do.

A source is a topic with the layouts that its pages may have. ``SOURCES`` lists
the built-in ones; to add one, pass ``SOURCES | {topic: (layout, ...)}`` as the
``mappings`` of an ingest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWS = "news_mentions"
SOCIAL = "social_mentions"

ITEM_KEY = ["topic", "partition", "offset", "pos"]

# Prefix of stored post links; the listing gives only the path.
DEFAULT_POST_URL_PREFIX = "https://reddit.com"


def _get(v: Column, path: str, kind: str | None = None) -> Column:
    return F.try_variant_get(v, path, kind or "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def _null_or_not_object(v: Column) -> Column:
    """Present, but JSON null or not an object (SQL NULL when absent)."""
    return v.isNotNull() & (F.is_variant_null(v) | ~_is_object(v))


def _present_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def _text(v: Column, path: str) -> Column:
    return _get(v, path, "string")


def _is_finite_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(kind, F.lit("DECIMAL"))
    return v.isNotNull() & F.coalesce(numeric, F.lit(False))


def nyt_row(it: Column) -> dict[str, Column]:
    headline = _get(it, "$.headline")
    byline = _get(it, "$.byline")
    bad = (~_is_object(it) | _null_or_not_object(headline) | _null_or_not_object(byline)
           | _present_null(_get(it, "$.headline.main")))
    return {
        "bad_item": bad,
        "article_id": _text(it, "$._id"),
        "url": _text(it, "$.web_url"),
        "headline": _text(it, "$.headline.main"),
        "content": _text(it, "$.lead_paragraph"),
        "author": _text(it, "$.byline.original"),
        "published_text": _text(it, "$.pub_date"),
        "scored_text": F.coalesce(_text(it, "$.headline.main"), F.lit("")),
    }


def guardian_row(it: Column) -> dict[str, Column]:
    fields = _get(it, "$.fields")
    bad = ~_is_object(it) | _null_or_not_object(fields) | _present_null(_get(it, "$.webTitle"))
    return {
        "bad_item": bad,
        "article_id": _text(it, "$.id"),
        "url": _text(it, "$.webUrl"),
        "headline": _text(it, "$.webTitle"),
        "content": _text(it, "$.fields.bodyText"),
        "author": _text(it, "$.fields.byline"),
        "published_text": _text(it, "$.webPublicationDate"),
        "scored_text": F.coalesce(_text(it, "$.webTitle"), F.lit("")),
    }


# Seconds since the epoch that a timestamp can hold (years 1 to 9999).
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def reddit_row(it: Column, url_prefix: str = DEFAULT_POST_URL_PREFIX) -> dict[str, Column]:
    d = _get(it, "$.data")
    created = _get(d, "$.created_utc")
    seconds = _get(d, "$.created_utc", "double")
    required = [_get(d, f"$.{k}") for k in ("created_utc", "permalink", "title", "selftext")]
    missing = F.lit(False)
    for v in required:
        missing = missing | v.isNull() | F.is_variant_null(v)
    in_range = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    bad = (d.isNull() | ~_is_object(d) | missing | ~_is_finite_number(created)
           | ~F.coalesce(in_range, F.lit(False)))
    title, selftext = _text(d, "$.title"), _text(d, "$.selftext")
    micros = F.round(seconds * F.lit(1_000_000.0)).cast("bigint")
    return {
        "bad_item": F.coalesce(bad, F.lit(True)),
        "post_id": _text(d, "$.id"),
        "subreddit": _text(d, "$.subreddit_name_prefixed"),
        "url": F.concat(F.lit(url_prefix), _text(d, "$.permalink")),
        "title": title,
        "content": selftext,
        "score": _get(d, "$.score", "int"),
        "comment_count": _get(d, "$.num_comments", "int"),
        "author": _text(d, "$.author"),
        "created_at": F.when(~F.coalesce(bad, F.lit(True)), F.timestamp_micros(micros)),
        "is_post": F.lit(True),
        "scored_text": F.concat(title, F.lit(". "), selftext),
    }


@dataclass(frozen=True)
class PageLayout:
    """One kind of search page: where its items are, and how an item becomes a row of which table."""

    name: str
    page_path: str
    target: str
    mapper: Callable[..., dict[str, Column]]
    #: The mapper also takes the prefix of stored links.
    linked: bool = False


ARTICLE_DOCS = PageLayout("docs", "$.response.docs", NEWS, nyt_row)
ARTICLE_RESULTS = PageLayout("results", "$.response.results", NEWS, guardian_row)
POST_LISTING = PageLayout("children", "$.data.children", SOCIAL, reddit_row, linked=True)

#: The layouts of each topic's pages. A page has the first one whose path holds an array in it.
Mappings = dict[str, tuple[PageLayout, ...]]

SOURCES: Mappings = {"NYTimes": (ARTICLE_DOCS,), "TheGuardian": (ARTICLE_RESULTS,), "Reddit": (POST_LISTING,)}


def layouts_of(mappings: Mappings, target: str | None = None) -> list[PageLayout]:
    """Every layout that some topic uses, once, optionally only those that fill ``target``."""
    found = {layout.name: layout for layouts in mappings.values() for layout in layouts}
    if any(found[layout.name] != layout for layouts in mappings.values() for layout in layouts):
        raise ValueError("page layouts that differ need different names")
    return [layout for layout in found.values() if target in (None, layout.target)]


NEWS_FIELDS = ["article_id", "url", "headline", "content", "author", "published_text", "scored_text"]
SOCIAL_FIELDS = ["post_id", "subreddit", "url", "title", "content", "score", "comment_count",
                 "author", "created_at", "is_post", "scored_text"]


def explode_pages(decoded: DataFrame, mappings: Mappings = SOURCES) -> DataFrame:
    """One row per page item of routed records, with its page's layout and the item as a ``VARIANT``.

    Only objects of a known topic are read. A missing page path, a value that
    is not an array, or an empty array yields no rows. Neither does an object
    that a ``VARIANT`` cannot hold.
    """
    doc = F.col("doc")

    def page(layout: PageLayout) -> Column:
        found = F.try_variant_get(doc, layout.page_path, "array<variant>")
        return F.when(found.isNotNull(), F.struct(F.lit(layout.name).alias("layout"), found.alias("items")))

    pages = F.lit(None)
    for topic, layouts in mappings.items():
        pages = F.when(F.col("topic") == topic, F.coalesce(*map(page, layouts))).otherwise(pages)
    currency = F.try_variant_get(doc, "$.currency", "variant")
    crypto_id = F.when(F.schema_of_variant(currency) == "BIGINT",
                       F.try_variant_get(doc, "$.currency", "int"))
    routed = decoded.where(F.col("is_object") & F.col("topic").isin(*mappings))
    return (routed.select("topic", "partition", "offset", "timestamp",
                          currency.isNotNull().alias("has_currency"),
                          crypto_id.alias("crypto_id"), pages.alias("page"))
            .select("topic", "partition", "offset", "timestamp", "has_currency", "crypto_id", "page.layout",
                    F.posexplode("page.items").alias("pos", "item")))


def explode_items(decoded: DataFrame) -> DataFrame:
    """Page items without their payload (the registered result)."""
    return explode_pages(decoded).select("topic", "partition", "offset", "timestamp", "pos",
                                         "has_currency", "crypto_id")


def map_items(pages: DataFrame, target: str, url_prefix: str = DEFAULT_POST_URL_PREFIX,
              mappings: Mappings = SOURCES) -> DataFrame:
    """Map the exploded items of every page layout that fills ``target`` to its row layout.

    Every item is kept, with ``bad_item`` set when its mapping could not read
    it; callers filter or quarantine on that flag and on ``has_currency``.
    """
    fields = NEWS_FIELDS if target == NEWS else SOCIAL_FIELDS
    parts = []
    for layout in layouts_of(mappings, target):
        item = F.col("item")
        cols = layout.mapper(item, url_prefix) if layout.linked else layout.mapper(item)
        parts.append(pages.where(F.col("layout") == layout.name).select(
            "topic", "partition", "offset", "timestamp", "pos", "has_currency", "crypto_id",
            F.coalesce(cols["bad_item"], F.lit(True)).alias("bad_item"),
            *[cols[f].alias(f) for f in fields]))
    return reduce(DataFrame.unionByName, parts)


def normalized(pages: DataFrame, topic: str, url_prefix: str = DEFAULT_POST_URL_PREFIX) -> DataFrame:
    """Rows that the built-in source ``topic`` gives; items it cannot map are dropped."""
    target = SOURCES[topic][0].target
    fields = NEWS_FIELDS if target == NEWS else SOCIAL_FIELDS
    return (map_items(pages.where(F.col("topic") == topic), target, url_prefix)
            .where(F.col("has_currency") & ~F.col("bad_item"))
            .select("topic", "partition", "offset", "pos", "crypto_id", *fields))
