"""Compare a Spark result with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("leads ventas agents audit_logs catalog_items mail_messages lead_updates lead_actions "
               "sale_actions agent_events api_records sheet_rows").split()


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", None)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", v)


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) if c in got else i for i, c in enumerate(columns)]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, sql: str, tables: str) -> None:
    con = duck(tables)
    cols = df.columns
    spark_rows = sorted(rows_of_spark(df), key=repr)
    sql_rows = sorted(rows_of_sql(con, sql, cols), key=repr)
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}"
    for a, b in zip(spark_rows, sql_rows):
        assert a == b, f"first difference:\nspark {a}\nsql   {b}"
