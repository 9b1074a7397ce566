"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 9) -> Counter:
    columns = df.columns
    out = Counter()
    for r in df.collect():
        out[tuple(_norm(r[c], digits) for c in columns)] += 1
    return out


def assert_same(spark_df, duck_pdf: pd.DataFrame, digits: int = 9, show: int = 5):
    left = spark_rows(spark_df, digits)
    right = rows_of(duck_pdf, spark_df.columns, digits)
    if left == right:
        return
    only_l = list((left - right).elements())[:show]
    only_r = list((right - left).elements())[:show]
    raise AssertionError(
        f"spark rows={sum(left.values())} sql rows={sum(right.values())}\n"
        f"only in spark: {only_l}\nonly in sql: {only_r}")
