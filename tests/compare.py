"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "line_feed", "tally_records", "request_log", "request_bodies",
    "file_manifest", "metric_points", "node_settings",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, places):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[us]")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if hasattr(v, "hour") and hasattr(v, "isoformat") and not isinstance(v, str):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.to_datetime64().astype("datetime64[us]")
    return v


def rows_of(pdf: pd.DataFrame, columns, places: int) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v if not (isinstance(v, float) and math.isnan(v)) else None, places) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, places: int = 6, columns=None) -> int:
    """Assert the Spark result and the SQL result hold the same multiset of rows."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = list(columns or spark_df.columns)
    assert list(want.columns)[: len(columns)] == columns or set(columns) <= set(want.columns), (
        f"columns differ: {list(want.columns)} vs {columns}"
    )
    g = sorted(rows_of(got, columns, places), key=_sort_key)
    w = sorted(rows_of(want, columns, places), key=_sort_key)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs sql {len(w)}; only in spark {only_g}; only in sql {only_w}"
        )
    return len(g)
