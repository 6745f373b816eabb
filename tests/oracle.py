"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["requests", "log_lines", "labelled_sessions", "run_requests", "predictions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, bool):
        return v
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "",
                  (str(x) if isinstance(x, tuple) else x) if x is not None else 0) for x in row)


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(a).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, con, sql, key=None, tol=1e-9):
    """Assert the Spark frame and the SQL give the same rows (as a multiset)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    sort_idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    sk = lambda r: _key(tuple(r[i] for i in sort_idx))
    g.sort(key=sk)
    w.sort(key=sk)
    for rg, rw in zip(g, w):
        for c, x, y in zip(cols, rg, rw):
            assert same(x, y, tol), (c, rg, rw)
    return len(g)
