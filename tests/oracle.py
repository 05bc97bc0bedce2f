"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tx_topic", "raw_transactions", "scored_transactions", "fraud_predictions")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm_value(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                               and pd.isna(v) and not isinstance(v, float)) else v)
                         for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame(sdf.collect(), columns=sdf.columns, dtype=object)


def assert_same(sdf, sql: str, tables_dir: str, close: float = 1e-6) -> int:
    """The Spark DataFrame and the SQL result hold the same multiset of rows."""
    got = spark_rows(sdf)
    want = duckdb_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _rows(got, list(got.columns)), _rows(want.astype(object), list(want.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=close, abs_tol=close), (x, y)
                else:
                    assert u == v, (x, y)
    return len(a)


def assert_same_summary(sdf, sql: str, tables_dir: str, keys: list[str]) -> None:
    """For very large results: compare per-key row counts and column checksums.

    Both sides are reduced to one row per ``keys`` value with the number of
    rows and, for each other column, its non-NULL count and distinct count.
    """
    from pyspark.sql import functions as F

    others = [c for c in sdf.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("n")]
    sql_aggs = ["count(*) AS n"]
    for c in others:
        aggs += [F.count(c).alias(f"c_{c}"), F.count_distinct(c).alias(f"d_{c}")]
        sql_aggs += [f"count({c}) AS c_{c}", f"count(DISTINCT {c}) AS d_{c}"]
    got = sdf.groupBy(*keys).agg(*aggs)
    key_list = ", ".join(keys)
    want_sql = f"SELECT {key_list}, {', '.join(sql_aggs)} FROM ({sql}) q GROUP BY {key_list}"
    assert_same(got, want_sql, tables_dir)
