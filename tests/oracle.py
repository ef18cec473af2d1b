"""Compare a Spark result with the same result stated in SQL and run by DuckDB.

Rows are compared as a multiset after normalising values: arrays become
tuples, floats are compared to 9 significant digits, dates and timestamps as
ISO text, and NULL/NaN as one missing marker.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["purchases", "products", "listings", "subscribers", "subscriber_updates", "people",
          "readings", "comments", "runs", "model_events", "embeddings", "churn_observations", "shop_sales",
          "shop_items"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("<null>",)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return ("<null>",)
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same(spark_df, con, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows; return the row count."""
    cols, expected = rows_of_duck(con, sql)
    if check_columns:
        assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, f"first differing row:\n spark: {g}\n sql:   {e}"
    return len(got)
