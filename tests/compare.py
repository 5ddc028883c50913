"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["watch_regions", "raw_vessel_events", "raw_effort_reports", "protected_areas", "vessel_registry",
          "anomaly_log", "run_log", "bus_messages", "landed_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(r):
    return json.dumps(r, default=str)


def same_rows(df, con, sql):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=key)
    return got, want
