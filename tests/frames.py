"""Comparison of query results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["fx_rates", "rate_updates", "basket_weights", "published_index", "rate_payloads", "lookup_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every bundled table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _order(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, float("inf") if math.isnan(x) else round(x, 6)))
        else:
            out.append((2, x) if not isinstance(x, tuple) else (2, str(x)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_plain(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(cols_a, rows_a, cols_b, rows_b, rel: float = 1e-9) -> None:
    """Equal column names and equal multisets of rows, floats to ``rel``."""
    assert cols_a == cols_b
    assert len(rows_a) == len(rows_b)
    bad = [
        (a, b)
        for a, b in zip(sorted(rows_a, key=_order), sorted(rows_b, key=_order))
        if not _close(a, b, rel)
    ]
    assert not bad, bad[:5]


def assert_matches_sql(df, con, sql: str) -> None:
    assert_same_rows(*spark_rows(df), *duck_rows(con, sql))
