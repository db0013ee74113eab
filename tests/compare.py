"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "tick_log", "tick_deliveries", "price_cursor", "quote_pages", "stored_prices", "stats_versions", "volatility_updates",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("o", v)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "f":
            out.append(("f", round(v[1], 6)))
        else:
            out.append((v[0], repr(v[1:])))
    return out


def compare(spark_rows, spark_cols, sql_rows, sql_cols, ordered=False, rel=1e-9):
    """Raise AssertionError describing the first difference, if any."""
    assert [c.lower() for c in spark_cols] == [c.lower() for c in sql_cols], (spark_cols, sql_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark {x}\n sql   {y}")
