"""Helpers to compare a Spark result with a DuckDB result of the same SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("business", "reviewer", "review", "checkin", "tip", "business_delivery", "activity")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(left, right, ordered: bool = False) -> tuple[bool, str]:
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return False, f"row {i} differs:\n  {x}\n  {y}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
