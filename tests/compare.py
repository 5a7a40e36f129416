"""Compare a Spark result with the same question asked of DuckDB over the same files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from tradeworks.sources.schemas import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str, columns):
    con = duck(root)
    quoted = ', '.join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def assert_same(df, root: str, sql: str) -> None:
    cols = df.columns
    got = sorted(rows_of_spark(df), key=_sort_key)
    want = sorted(rows_of_sql(root, sql, cols), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
