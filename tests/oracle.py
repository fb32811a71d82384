"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("feeds", "delivered_files", "feed_lines", "loaded_events", "error_lines",
          "events", "documents")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_sql(tables_dir: str, sql: str, columns) -> Counter:
    con = duck(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def rows_of_df(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def assert_same(df, tables_dir: str, sql: str, columns=None):
    columns = columns or df.columns
    got = rows_of_df(df, columns)
    want = rows_of_sql(tables_dir, sql, columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, "
                             f"{sum((want - got).values())} missing\nextra: {extra}\nmissing: {missing}")
