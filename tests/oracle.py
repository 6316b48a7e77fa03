"""Comparing Spark results with DuckDB statements as row multisets."""

from __future__ import annotations

import datetime as dt
import os
import decimal
from collections import Counter

import duckdb

TABLES = ["order_lines", "order_line_text", "order_line_changes"]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        d = decimal.Decimal(value)
        return "N" + format(d.normalize(), "f") if d != 0 else "N0"
    if isinstance(value, float):
        return "F" + repr(round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return "T" + value.isoformat()
    if isinstance(value, dt.date):
        return "D" + value.isoformat()
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    if not only_spark and not only_duck:
        return ""
    return f"spark-only {sum((a - b).values())}: {only_spark}\nduckdb-only {sum((b - a).values())}: {only_duck}"
