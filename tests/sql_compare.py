"""Compare a Spark result with the same result stated in SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "daily_sales",
    "forecast_requests",
    "store_master",
    "oil_prices",
    "holiday_events",
    "run_log",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(frame) -> tuple[list[str], list[tuple]]:
    return frame.columns, rows_of(tuple(r) for r in frame.collect())


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(close(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:5]


def assert_frames_close(got_frame, want_frame) -> None:
    assert_rows_close(spark_rows(got_frame)[1], spark_rows(want_frame)[1])


def assert_same(frame, sql: str, data_dir: str) -> None:
    cols, got = spark_rows(frame)
    want_cols, want = duck_rows(sql, data_dir)
    assert want_cols == cols, (want_cols, cols)
    assert_rows_close(got, want)
