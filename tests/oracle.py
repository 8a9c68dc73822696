"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "catalog_titles", "catalog_credits", "rating_merged", "rating_movies", "rating_details",
    "customer", "orders", "lineitem", "documents",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame and the SQL give the same bag (or sequence) of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm, _diff(s_norm, d_norm)
    else:
        assert Counter(s_norm) == Counter(d_norm), _diff(s_norm, d_norm)
    return len(s_norm)


def _diff(a, b) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nsql-only {len(list((cb - ca).elements()))}: {only_b}"
