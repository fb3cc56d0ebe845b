"""Compare a Spark DataFrame with the result of SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(value):
    """Rows, structs and lists as nested tuples, so both engines' values compare alike."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _sort_key(row):
    return repr(tuple("~" if v is None else (round(v, 6) if isinstance(v, float) else v) for v in row))


def close(a, b, rel: float = 1e-9) -> bool:
    """Equality with a relative tolerance for floats, recursively."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [plain(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [plain(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    """Assert the DataFrame holds the same multiset of rows as the SQL (same column order)."""
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert close(g, w), f"row differs:\n got  {g}\n want {w}"
