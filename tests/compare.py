"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("readings", "csv_lines", "point_log", "detector_runs", "events", "sensor_channels")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return x
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, (list, tuple)) or hasattr(x, "tolist"):
        return tuple(_norm(v) for v in (x.tolist() if hasattr(x, "tolist") else x))
    if isinstance(x, bool):
        return x
    if isinstance(x, int):
        return x
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def _close(a, b) -> bool:
    """Equal, or floats that differ in the order of their sums alone."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _rounded(x):
    if isinstance(x, tuple):
        return tuple(map(_rounded, x))
    return float(f"{x:.12g}") if isinstance(x, float) else x


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: repr(_rounded(r)))


def spark_rows(df, columns):
    return rows(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return rows(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql):
    cols = df.columns
    a, b = spark_rows(df, cols), duck_rows(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, reference {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
