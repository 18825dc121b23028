"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["transfer_logs", "wrap_logs", "block_headers", "coverage_segments", "event_sources",
          "networks", "head_observations", "sync_cursors", "project_queries", "release_entries",
          "stored_objects"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_df, sql: str, folder: str):
    got = rows_of(spark_df.collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
