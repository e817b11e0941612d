"""Compare a Spark query's rows with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, list):
        return str(list(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized(df: pd.DataFrame, places: int = 9) -> list:
    df = df.astype(object).where(pd.notna(df), None)
    rows = [tuple(_norm(v, places) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, folder: str, sql: str, places: int = 9) -> list:
    """Human-readable differences between the Spark result and the SQL result (empty when equal)."""
    left = spark_df.toPandas()
    right = duckdb_rows(folder, sql)
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns {list(left.columns)} != {list(right.columns)}")
        return problems
    a, b = normalized(left, places), normalized(right, places)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    sa, sb = set(a), set(b)
    for r in sorted(sa - sb, key=str)[:5]:
        problems.append(f"only in Spark: {r}")
    for r in sorted(sb - sa, key=str)[:5]:
        problems.append(f"only in SQL: {r}")
    return problems
