"""Comparing query results as multisets of rows, tolerant of float rounding."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ["traveler", "member_lvl", "booking", "ticket", "checkin", "flight_leg_snapshot",
               "ref_geo", "feed_lines", "leg_snapshot_log",
               "feed_manifest"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return str(v)[:10] if str(v).endswith("00:00:00") else str(v)
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same columns (by name) and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, actual.columns), key=_key)
    e = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, actual.columns):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
