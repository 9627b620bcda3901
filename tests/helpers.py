"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = ["reviews", "businesses", "interactions", "train_ratings", "test_ratings"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return "nan"
        return round(float(value), digits) + 0.0
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalise(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((str(k), normalise(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def assert_same_rows(df, folder: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows; return the count."""
    got = Counter(tuple(normalise(v, digits) for v in row) for row in df.collect())
    want = Counter(tuple(normalise(v, digits) for v in row) for row in duckdb_rows(folder, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
