"""Comparing Spark results with reference SQL evaluated by DuckDB over the same Parquet."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from orderwatch.sources.tables import SOURCE_TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_df(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, columns=None, ordered=False):
    columns = columns or df.columns
    got = rows_of_df(df, columns)
    want = rows_of_sql(con, sql, columns)
    if ordered:
        assert got == want
        return got
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (got {len(got)}, want {len(want)})"
    return got
