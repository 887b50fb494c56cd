"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("engine_cycles", "service_cycles", "log_lines", "log_archives", "scored_cycles", "experiment_runs",
          "model_registry")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def sort_key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def assert_same(spark_df, con, sql: str, key=None, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert set(cols) == set(want.columns), (cols, list(want.columns))
    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(want, cols), key=sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
