"""Run a DuckDB statement over the Parquet tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "merchants", "cashiers", "cashier_sessions", "cashier_logins", "customers", "customer_updates",
    "scan_events", "card_commands", "signups", "gateway_requests", "code_events", "erasure_requests",
    "access_log", "admin_users",
]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    cols, got = rows_of(df)
    ocols, want = duck(root, sql)
    want = [tuple(_norm(x) for x in r) for r in want]
    assert cols == ocols, (cols, ocols)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        missing = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
