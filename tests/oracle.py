"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "pulseboard", "plans")
TABLES = ["usage_records", "usage_exports", "app_sessions"]


def sql_text(name: str, folder: str = SQL_DIR) -> str:
    with open(os.path.join(folder, name + ".sql")) as f:
        return f.read()


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(x, digits) for x in v.toArray().tolist())
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9, ordered: bool = False) -> None:
    cols, expected = run_duckdb(sql, data_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        for a, b in zip(got, expected):
            assert tuple(_norm(v, digits) for v in a) == tuple(_norm(v, digits) for v in b), (a, b)
        return
    g, e = normalise(got, digits), normalise(expected, digits)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ; expected but absent: {missing}; present but unexpected: {extra}")
