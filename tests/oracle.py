"""Compare a Spark result with a SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["tower_snapshot", "tower_diffs", "export_lines", "probes", "lookup_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every test table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """Assert both sides hold the same multiset of rows, in the same column order."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")


def assert_close_rows(df, con, sql: str, keys: int, tolerance: float = 1e-3) -> None:
    """Assert both sides hold one row for each value of the first ``keys`` columns, equal in the others
    but for small differences of doubles."""
    sides = []
    for rows in (df.collect(), con.execute(sql).fetchall()):
        sides.append({tuple(map(_norm, row[:keys])): tuple(row[keys:]) for row in rows})
        assert len(sides[-1]) == len(rows)
    got, want = sides
    assert got.keys() == want.keys()
    for key, row in got.items():
        for a, b in zip(row, want[key]):
            assert abs(a - b) <= tolerance if isinstance(a, float) and b is not None else a == b, (key, row, want[key])
