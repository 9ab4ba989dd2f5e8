"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, normalised_rows(cur.fetchall())


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    names, expected = duck_rows(tables_dir, sql)
    actual = normalised_rows(df.collect())
    assert list(df.columns) == names, (df.columns, names)
    if ordered:
        assert actual == expected
    else:
        ca, ce = Counter(actual), Counter(expected)
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        assert ca == ce, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)})"
