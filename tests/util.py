"""Helpers shared by the tests: DuckDB views over a table folder and multiset comparison."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(iterable):
    return sorted((tuple(norm(x) for x in r) for r in iterable), key=repr)


def assert_same(df, con, sql):
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert rows(df.collect()) == rows(expected.fetchall())
