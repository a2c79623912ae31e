"""Comparing a Spark result with a DuckDB result as unordered row multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["result_rows", "result_pages", "odds_snapshots", "runner_scores", "eval_records"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    a, b = canonical(spark_rows), canonical(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
