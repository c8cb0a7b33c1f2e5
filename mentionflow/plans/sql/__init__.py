"""DuckDB SQL that states what each dashboard query returns.

Each file is a query over the tables registered as views under their own names.
Placeholders such as ``{as_of}`` take SQL timestamp expressions, for example
``timestamp_literal(...)`` or the report-time rule ``REPORT_TIME``. Tests run
these statements next to the Spark queries and compare the rows.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent

# Bounds of the fetched mentions, over both mention tables.
_FETCH_BOUNDS = ("(SELECT {agg}(t) FROM (SELECT {agg}(fetch_date) AS t FROM news_mentions "
                 "UNION ALL SELECT {agg}(fetch_date) FROM social_mentions))")

# The latest 12-hour crawl boundary (from midnight UTC) not after the newest fetch.
REPORT_TIME = ("to_timestamp(floor(epoch(" + _FETCH_BOUNDS.format(agg="max") + ") / 43200) * 43200)")

# The 12-hour crawl boundary not after the oldest fetch.
FIRST_CRAWL = ("to_timestamp(floor(epoch(" + _FETCH_BOUNDS.format(agg="min") + ") / 43200) * 43200)")

# UTC calendar days of the oldest fetch and of the report time.
FIRST_DAY = "CAST(" + _FETCH_BOUNDS.format(agg="min") + " AT TIME ZONE 'UTC' AS DATE)"
REPORT_DAY = "CAST((" + REPORT_TIME + ") AT TIME ZONE 'UTC' AS DATE)"


def timestamp_literal(value: dt.datetime) -> str:
    """A UTC timestamp literal for DuckDB."""
    return f"TIMESTAMPTZ '{value.isoformat(sep=' ')}+00'"


def date_literal(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str, **params: str) -> str:
    """The statement in ``<name>.sql`` with its placeholders filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.format(**params) if params else text
