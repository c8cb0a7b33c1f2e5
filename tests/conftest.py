"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import time
from pathlib import Path

import duckdb
import pytest

from mentionflow.session import build_session, checkpoint_dir

# Collected timestamps are converted in the Python process's zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8, app_name="mentionflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    try:
        from decimal import Decimal
        if isinstance(value, Decimal):
            return round(float(value), 6)
    except ImportError:
        pass
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, statement: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(statement).fetchall()), key=repr)
