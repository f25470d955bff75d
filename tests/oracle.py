"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "acct_feed",
    "acct_master",
    "txn_feed",
    "txn_ledger",
    "txn_landing",
    "run_log",
    "branch_codes",
    "merchant_profiles",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral_value() or True else str(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z",)
    return ("s", str(v))


def normalise(rows, columns=None):
    out = []
    for r in rows:
        vals = list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=repr)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def sql_rows(folder: str, sql: str, columns):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def assert_same(df, folder: str, sql: str, columns=None):
    columns = list(columns or df.columns)
    got = normalise(spark_rows(df, columns))
    want = normalise(sql_rows(folder, sql, columns))
    if got != want:
        g, w = set(got), set(want)
        extra = [x for x in got if x not in w][:5]
        lost = [x for x in want if x not in g][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {lost}"
        )
