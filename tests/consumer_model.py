"""A plain-Python model of the crawl and the consumer, one record and item at a time.

This is the brute-force check for the Spark jobs: it reads the same small
tables with pyarrow and walks the records in arrival order exactly as the rules
describe, with Python's own ``json`` and URL encoding.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import urllib.parse
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq

PAGES = {"NYTimes": ("response", "docs"), "TheGuardian": ("response", "results"),
         "Reddit": ("data", "children")}
TARGET = {"NYTimes": "news_mentions", "TheGuardian": "news_mentions", "Reddit": "social_mentions"}
EPOCH = dt.datetime(1970, 1, 1)
MISSING = object()

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
                 r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def rows(tables_dir: str, name: str) -> list[dict]:
    out = pq.read_table(str(Path(tables_dir) / f"{name}.parquet")).to_pylist()
    for row in out:
        for k, v in row.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


def micros(ts: dt.datetime | None) -> int | None:
    return None if ts is None else (ts - EPOCH) // dt.timedelta(microseconds=1)


def decode(value) -> tuple[str, object]:
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    if not text.strip():
        return "blank", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", None
    if doc is None:
        return "json_null", None
    return "ok", doc


def as_text(v):
    """A JSON scalar as the text a string column stores; NULL when absent or null."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return v if isinstance(v, str) else json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return MISSING
        obj = obj[key]
    return obj


def is_int32(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31


@dataclass
class Item:
    topic: str
    partition: int
    offset: int
    timestamp: dt.datetime
    pos: int
    has_currency: bool
    crypto_id: int | None
    raw: object
    layout: str                         # the known source whose pages look like this one
    mapped: dict | None = None          # None when the handler errs
    reason: str | None = None           # validation reason
    known: bool = True
    fields: dict = field(default_factory=dict)

    @property
    def key(self):
        return (self.topic, self.partition, self.offset, self.pos)

    @property
    def arrival(self):
        return (self.timestamp, self.topic, self.partition, self.offset, self.pos)

    @property
    def target(self):
        return TARGET[self.layout]

    @property
    def url(self):
        return self.mapped["url"] if self.mapped else None


def map_nyt(it) -> dict | None:
    if not isinstance(it, dict):
        return None
    for k in ("headline", "byline"):
        if k in it and not isinstance(it[k], dict):
            return None
    if get(it, "headline", "main") is None:
        return None
    main = get(it, "headline", "main")
    return {"article_id": as_text(get(it, "_id")), "url": as_text(get(it, "web_url")),
            "headline": as_text(main), "content": as_text(get(it, "lead_paragraph")),
            "author": as_text(get(it, "byline", "original")),
            "published_text": as_text(get(it, "pub_date")),
            "scored_text": "" if main is MISSING else as_text(main)}


def map_guardian(it) -> dict | None:
    if not isinstance(it, dict):
        return None
    if "fields" in it and not isinstance(it["fields"], dict):
        return None
    if "webTitle" in it and it["webTitle"] is None:
        return None
    title = get(it, "webTitle")
    return {"article_id": as_text(get(it, "id")), "url": as_text(get(it, "webUrl")),
            "headline": as_text(title), "content": as_text(get(it, "fields", "bodyText")),
            "author": as_text(get(it, "fields", "byline")),
            "published_text": as_text(get(it, "webPublicationDate")),
            "scored_text": "" if title is MISSING else as_text(title)}


def map_reddit(it, prefix: str) -> dict | None:
    d = get(it, "data")
    if not isinstance(d, dict):
        return None
    for k in ("created_utc", "permalink", "title", "selftext"):
        if d.get(k) is None:
            return None
    created = d["created_utc"]
    if isinstance(created, bool) or not isinstance(created, (int, float)) or not math.isfinite(created):
        return None

    def num(v):
        return v if is_int32(v) else None

    return {"post_id": as_text(d.get("id")), "subreddit": as_text(d.get("subreddit_name_prefixed")),
            "url": prefix + as_text(d["permalink"]), "title": as_text(d["title"]),
            "content": as_text(d["selftext"]), "score": num(d.get("score")),
            "comment_count": num(d.get("num_comments")), "author": as_text(d.get("author")),
            "created_at": EPOCH + dt.timedelta(seconds=created),
            "scored_text": as_text(d["title"]) + ". " + as_text(d["selftext"])}


def local_time(text: str | None) -> dt.datetime | None:
    m = ISO.match(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(m.group(1))
    except ValueError:
        return None


def validate(item: Item) -> str | None:
    m = item.mapped
    if item.target == "news_mentions":
        if m["article_id"] is None:
            return "not_null"
        if any(m[c] is not None and len(m[c]) > n for c, n in (("article_id", 500), ("author", 500), ("url", 255))):
            return "too_long"
        if m["published_text"] is not None and local_time(m["published_text"]) is None:
            return "bad_timestamp"
        return None
    if m["post_id"] is None:
        return "not_null"
    limits = (("post_id", 100), ("author", 100), ("subreddit", 50), ("url", 255))
    if any(m[c] is not None and len(m[c]) > n for c, n in limits):
        return "too_long"
    return None


class Consumer:
    """Everything the batch consumer does with one folder of tables."""

    def __init__(self, tables_dir: str, prefix: str, subscribe: bool = True, any_page: tuple[str, ...] = (),
                 by_partition: bool = False):
        """``any_page`` are further topics, whose pages have the layout of any known one.

        ``by_partition`` takes one partition after another, each in arrival order.
        """
        self.sources = rows(tables_dir, "crawl_sources")
        names = {s["name"] for s in self.sources}
        msgs = rows(tables_dir, "messages")
        uniq = {}
        for r in msgs:
            uniq.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.all_records = sorted(uniq.values(), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
        self.records = [r for r in self.all_records if r["topic"] in names] if subscribe else self.all_records
        if by_partition:
            self.records = sorted(self.records, key=lambda r: r["partition"])
        self.known_topics = {*PAGES, *any_page}
        self.asset_ids = {r["crypto_id"] for r in rows(tables_dir, "cryptocurrencies")}
        self.stored_urls = {
            "news_mentions": {r["url"] for r in rows(tables_dir, "news_mentions") if r["url"] is not None},
            "social_mentions": {r["url"] for r in rows(tables_dir, "social_mentions") if r["url"] is not None},
        }
        self.max_id = {t: max(r["id"] for r in rows(tables_dir, t)) for t in self.stored_urls}
        self.prefix = prefix
        self.decoded = {}
        self.items: list[Item] = []
        for r in self.records:
            key = (r["topic"], r["partition"], r["offset"])
            status, doc = decode(r["value"])
            self.decoded[key] = (status, isinstance(doc, dict), r["timestamp"])
            if not isinstance(doc, dict) or r["topic"] not in self.known_topics:
                continue
            layouts = [r["topic"]] if r["topic"] in PAGES else [*PAGES]
            layout = next((x for x in layouts if isinstance(get(doc, *PAGES[x]), list)), None)
            if layout is None:
                continue
            page = get(doc, *PAGES[layout])
            cur = doc.get("currency", MISSING)
            for pos, raw in enumerate(page):
                it = Item(r["topic"], r["partition"], r["offset"], r["timestamp"], pos,
                          cur is not MISSING, cur if is_int32(cur) else None, raw, layout)
                it.mapped = {"NYTimes": map_nyt, "TheGuardian": map_guardian}.get(
                    layout, lambda x: map_reddit(x, prefix))(raw)
                if it.mapped is not None:
                    it.reason = validate(it)
                it.known = it.crypto_id is None or it.crypto_id in self.asset_ids
                self.items.append(it)

    def handled(self, it: Item) -> bool:
        return it.has_currency and it.mapped is not None

    def candidate(self, it: Item) -> bool:
        return self.handled(it) and it.reason is None and it.known

    def static_reason(self, it: Item) -> str | None:
        if not it.has_currency:
            return "no_currency"
        if it.mapped is None:
            return "bad_item"
        if it.reason is not None:
            return it.reason
        if not it.known:
            return "unknown_asset"
        return None

    def dedup(self, target: str) -> list[Item]:
        seen = set(self.stored_urls[target])
        kept = []
        for it in self.items:
            if it.target != target or not self.candidate(it):
                continue
            if it.url is None:
                kept.append(it)
            elif it.url not in seen:
                seen.add(it.url)
                kept.append(it)
        return kept

    def cut(self) -> tuple[list[Item], dict]:
        """Items kept by the page cut, and the reject reason of every other item."""
        seen = {t: set(u) for t, u in self.stored_urls.items()}
        kept, rejected, broken = [], {}, set()
        for it in self.items:
            rec = (it.topic, it.partition, it.offset)
            if rec in broken:
                rejected[it.key] = "after_error"
                continue
            reason = self.static_reason(it)
            if reason is None and it.url is not None and it.url in seen[it.target]:
                reason = "duplicate_url"
            if reason is not None:
                rejected[it.key] = reason
                broken.add(rec)
                continue
            if it.url is not None:
                seen[it.target].add(it.url)
            kept.append(it)
        return kept, rejected

    def record_rejects(self) -> dict:
        out = {}
        for key, (status, _, _) in self.decoded.items():
            if status != "ok":
                out[key + (None,)] = status
            elif key[0] not in self.known_topics:
                out[key + (None,)] = "unknown_topic"
        return out


def form_encode(name: str) -> str:
    return urllib.parse.urlencode({"q": name})[2:]
