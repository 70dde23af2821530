"""Comparison helpers: run reference SQL in DuckDB and compare results as multisets."""

import datetime
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, places: int = 9):
    """A comparable form of a value: floats to ``places`` decimals, NaN as null, dates as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, places)
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, places) for x in v)
    return v


def rows_of(records, places: int = 9):
    return sorted((tuple(canon(x, places) for x in r) for r in records), key=repr)


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, tables_dir: str, sql: str, places: int = 9):
    """The DataFrame equals the SQL result as a multiset, with the same column names."""
    cols, expected = sql_rows(tables_dir, sql)
    assert df.columns == cols
    got = rows_of([tuple(r) for r in df.collect()], places)
    exp = rows_of(expected, places)
    assert len(got) == len(exp)
    assert got == exp
