"""Helpers to compare a Spark DataFrame with a DuckDB query as multisets."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tillbook import schemas


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, float):
        return Decimal(str(v)).quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, folder, sql):
    got = spark_rows(df)
    want = duck_rows(folder, sql, df.columns)
    extra = got - want
    missing = want - got
    assert not extra and not missing, f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]} (sizes {sum(got.values())} vs {sum(want.values())})"
