"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["road_nodes", "road_links", "segment_resources", "ping_resources", "ping_messages",
          "sensor_documents", "fleet_snapshots", "placemark_archives"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
