"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["order_headers", "order_details", "currency_rates", "sale_records", "exec_runs",
          "statement_texts", "db_objects", "stat_messages", "documents"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path + '/*.parquet' * os.path.isdir(path)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same(df, sql: str, root: str, ordered: bool = False, rel_tol: float = 1e-9) -> None:
    """Same column names and the same multiset of rows (or sequence, if ``ordered``)."""
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = norm_rows(tuple(r) for r in df.collect())
    expected = norm_rows(expected)
    if ordered:
        assert actual == expected
        return
    ca, ce = Counter(actual), Counter(expected)
    if ca == ce:
        return
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                         f"missing {missing}; unexpected {extra}")
