"""Comparing a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("lookup", "staff", "company", "hiring_manager", "job", "job_goal", "talent", "talent_email",
              "candidate", "hiring_event", "outreach_message", "screen_note")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, bool) or isinstance(v, (int, str)):
        return v
    return str(v)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """'' when both are the same multiset of rows (column order as given), else a short report."""
    (c1, r1), (c2, r2) = spark_rows, sql_rows
    if [c.lower() for c in c1] != [c.lower() for c in c2]:
        return f"columns differ: {c1} vs {c2}"
    a, b = sorted(r1, key=_key), sorted(r2, key=_key)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in sql: {only_b}"
