"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("accounts", "relations", "addresses", "branches", "feed_lines")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    con.close()
    return columns, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    missing = list((d_count - s_count).elements())[:5]
    extra = list((s_count - d_count).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
