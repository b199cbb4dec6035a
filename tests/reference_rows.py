"""Rows of reference SQL (DuckDB) over the stored tables, and their comparison with Spark's."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(root, f)}'")
    return con


def _plain(v):
    """One value in a form both engines' pandas output agree on."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    try:
        if v != v:  # NaN
            return None
    except (TypeError, ValueError):
        pass
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(pdf, cols):
    return sorted((tuple(_plain(x) for x in row) for row in pdf[cols].itertuples(index=False, name=None)), key=repr)


def same_rows(spark_df, duck_df, cols=None) -> bool:
    a = spark_df.toPandas()
    cols = cols or list(a.columns)
    return rows_of(a, cols) == rows_of(duck_df, cols)
