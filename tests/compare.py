"""Comparison of a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

from collections import Counter
import datetime as dt
import math

import duckdb

TABLES = ["payloads", "forecast_records", "forecast_history", "municipal_values", "run_events", "task_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(df, sql: str, tables_dir: str, cols=None, digits: int = 6) -> int:
    """Spark rows equal the SQL's rows as a multiset (floats to ``digits``)."""
    cols = cols or df.columns
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got_duck = [tuple(r[names.index(c)] for c in cols) for r in rel.fetchall()]
    got_spark = rows_of_spark(df, cols)
    a, b = multiset(got_spark, digits), multiset(got_duck, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\nonly spark: {only_a}\nonly sql: {only_b}"
        )
    return sum(a.values())
