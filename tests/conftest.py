"""Shared fixtures: one local Spark session, the test-data folder, comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import pytest

from shopspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="shopspark-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def canon(value):
    """A comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, int, float)):
        d = decimal.Decimal(repr(value)) if isinstance(value, float) else decimal.Decimal(value)
        d = d.quantize(decimal.Decimal("0.000001"))
        return ("n", "0" if d == 0 else str(d.normalize()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("t", value.astimezone(dt.timezone.utc).isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(location: str, sql: str, tables: list[str] | None = None) -> Counter:
    import duckdb
    from shopspark.schemas import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables or TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(canon(v) for v in row) for row in rows)


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
