"""Dashboard numbers of the double join, against joining made-up mentions row by row."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from mentionflow.plans import dashboard, rollup
from mentionflow.sources.tables import MentionTables

NOW = dt.datetime(2030, 5, 20, 12)
DAY = dt.timedelta(days=1)
ASSETS = [(1, "Beta", "B"), (2, "alpha", "A"), (3, "Gamma", "G"), (4, "Delta", "D"), (5, "Eta", "E")]


def mentions(seed: int, counts: dict[int | None, int]) -> list[tuple]:
    """(id, crypto_id, fetch_date, sentiment_score, score, comment_count) rows, some exactly on a bound."""
    rng = random.Random(seed)
    ages = [dt.timedelta(0), DAY, 2 * DAY, DAY / 2, 1.5 * DAY, 5 * DAY, -DAY / 4]
    assets = [asset for asset, n in counts.items() for _ in range(n)]
    return [(k, asset, NOW - rng.choice(ages), rng.choice([None, Decimal("0.5"), Decimal("-0.25"), Decimal(0)]),
             rng.choice([None, 3, -2, 40]), rng.choice([None, 0, 6])) for k, asset in enumerate(assets, 1)]


# Asset 3 has only news, 4 only posts, 5 nothing.
NEWS = mentions(1, {1: 7, 2: 4, 3: 3, None: 2})
POSTS = mentions(2, {1: 5, 2: 9, 4: 4, None: 2})


@pytest.fixture(scope="module")
def tables(spark):
    columns = "id LONG, crypto_id INT, fetch_date TIMESTAMP, sentiment_score DECIMAL(5,4), score INT, comment_count INT"
    return MentionTables(spark.createDataFrame(ASSETS, "crypto_id INT, name STRING, symbol STRING"),
                         spark.createDataFrame(NEWS, columns), spark.createDataFrame(POSTS, columns))


def joined(asset: int, since=dt.datetime.min, until=dt.datetime.max) -> list[tuple]:
    """Every news row of an asset beside every post; None where a side has none."""
    news, posts = ([r for r in rows if r[1] == asset and since <= r[2] <= until] or [None] for rows in (NEWS, POSTS))
    return [(n, p) for n in news for p in posts]


def mean(values: list) -> float | None:
    values = [v for v in values if v is not None]
    return float(sum(values)) / len(values) if values else None


def total(values: list) -> int | None:
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def summary(until=dt.datetime.max) -> list[tuple]:
    out = []
    for asset, name, symbol in sorted(ASSETS, key=lambda a: a[1].lower()):
        pairs = joined(asset, until=until)
        ages = [NOW - r[2] for r in POSTS if r[1] == asset and r[2] <= until]
        last, before = sum(a <= DAY for a in ages), sum(DAY <= a <= 2 * DAY for a in ages)
        flags = [None if (m := mean([pair[side][3] for pair in pairs if pair[side]])) is None else float(m >= 0) for side in (1, 0)]
        out.append((asset, name, symbol, (last - before) * 100 / before if before else 0.0,
                    sum(p is not None for _, p in pairs), sum(n is not None for n, _ in pairs), *flags))
    return out


def test_asset_summary(tables):
    assert [tuple(r) for r in dashboard.asset_summary(tables, NOW).collect()] == summary()


def test_summary_replay(tables):
    assert summary(NOW) != summary()
    assert [tuple(r) for r in dashboard.summary_replay(tables, NOW).collect()] == summary(NOW)


def test_media_sentiments(tables):
    ranked = []
    for asset, name, symbol in ASSETS:
        pairs = joined(asset)
        recent = [(n, p) for n, p in pairs if not n or not p or max(n[2], p[2]) >= NOW - DAY]
        scores = [[pair[side][3] for pair in pairs if pair[side] and pair[side][3] is not None] for side in (0, 1)]
        if recent:
            ranked.append((-sum(bool(n and p) for n, p in recent), asset, name, symbol,
                           *(sum(test(x) for x in side) for side in scores for test in (lambda x: x >= 0, lambda x: x < 0))))
    assert [tuple(r) for r in dashboard.media_sentiments(tables, NOW).collect()] == [r[1:] for r in sorted(ranked)[:3]]


def test_counts_beyond_bigint_are_null(spark):
    counts = spark.createDataFrame([(3, 0), (3, 5), (4_000_000_000, 4_000_000_000)], "a LONG, b LONG")
    assert [r[0] for r in counts.select(dashboard.joined_count(counts.a, counts.b)).collect()] == [3, 15, None]


def test_window_metrics(tables):
    want = []
    for asset, _, _ in ASSETS:
        pairs = joined(asset, NOW - DAY, NOW)
        want.append((asset, len({n[0] for n, _ in pairs if n}), len({p[0] for _, p in pairs if p}),
                     mean([n[3] for n, _ in pairs if n]), mean([p[3] for _, p in pairs if p]),
                     total([p[5] for _, p in pairs if p]), total([p[4] for _, p in pairs if p])))
    got = sorted(tuple(r) for r in rollup.window_metrics(tables, NOW, 24).collect())
    for found, expected in zip(got, want, strict=True):
        assert found == pytest.approx(expected)
