"""Order-free comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

VIEWS = ["txn_log", "serving_balances", "accounts", "posting_schedule"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    """Comparable form: NaN as a marker, dates and times as UTC nanoseconds."""
    import datetime

    import numpy as np
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.date, np.datetime64)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return ("time", t.value)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (str, bytes)) and v is not None and pd.api.types.is_scalar(v) and pd.isna(v) and not isinstance(v, float)):
                v = None
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-12) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows(actual, actual.columns)
    e = rows(expected, expected.columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or (rel and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)), (ra, re_)
            else:
                assert x == y or str(x) == str(y), (ra, re_)
