"""Run DuckDB SQL over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = ["app_logs", "change_log", "user_info", "sku_info", "category_tree", "provinces"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_text: bool):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of(records, columns, json_columns=()) -> Counter:
    out = Counter()
    for r in records:
        out[tuple(_norm(r[i], c in json_columns) for i, c in enumerate(columns))] += 1
    return out


def spark_rows(df, json_columns=()) -> Counter:
    cols = df.columns
    return rows_of([tuple(r) for r in df.collect()], cols, json_columns)


def duck_rows(con, sql: str, columns, json_columns=()) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in data], columns, json_columns)


def assert_same(df, con, sql: str, json_columns=(), allow_empty: bool = False):
    got = spark_rows(df, json_columns)
    want = duck_rows(con, sql, df.columns, json_columns)
    if not allow_empty:
        assert sum(want.values()) > 0, "expected result is empty"
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"missing: {missing}\nunexpected: {extra}")
