"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "book_orders", "shop_customers", "customer_updates", "book_catalog", "book_updates", "book_changes",
    "movie_titles", "movie_links", "movie_ratings", "activity_log", "employees", "events",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def rows(values) -> list:
    return sorted((norm(list(r)) for r in values), key=repr)


def assert_matches(df: DataFrame, sql: str, sf_dir: str) -> None:
    con = duck(sf_dir)
    expected = con.execute(sql).fetchall()
    got = df.collect()
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    g, e = rows(got), rows(expected)
    for a, b in zip(g, e):
        assert a == b, f"first difference:\n got {a}\n want {b}"
