"""Helpers to compare a Spark DataFrame with a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from sieve.sources.tables import PROJECT_TABLES


def duck(data_dir: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted((k, _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    out = []
    for row in df.collect():
        d = row.asDict(recursive=True)
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def assert_same_rows(df, con, sql: str) -> None:
    got = sorted(spark_rows(df), key=_key)
    exp = sorted(duck_rows(con, sql, df.columns), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference:\n spark {g}\n duckdb {e}"
