"""Comparison helpers: run SQL on DuckDB over the stored tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("follow_edges", "edge_lines", "adjacency_lines", "follow_log", "initial_centroids")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(value, digits: int):
    if isinstance(value, float):
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, list):
        return tuple(normal(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows, digits: int = 10) -> Counter:
    return Counter(tuple(normal(v, digits) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_as_sql(df, sql: str, folder: str, digits: int = 10) -> None:
    names, rows = spark_rows(df)
    expected_names, expected = duck_rows(sql, folder)
    assert names == expected_names, (names, expected_names)
    got, want = bag(rows, digits), bag(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:5]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:5]}"
    )
