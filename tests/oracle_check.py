"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets: decimals, integers, strings and times
exactly, doubles to a relative tolerance (sums of doubles depend on the
order they are added in).
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("trips", "trip_feed_lines", "fare_feed_lines", "zones")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}" if math.isfinite(v) else str(v))
        return (1, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert that ``spark_df`` and ``sql`` give the same columns and rows."""
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    return _compare(spark_df.collect(), expected, rel)


def assert_equal_rows(one, other, rel: float = 1e-9) -> int:
    """Assert that two Spark tables hold the same columns and rows."""
    assert one.columns == other.columns, f"columns differ: {one.columns} vs {other.columns}"
    return _compare(one.collect(), other.collect(), rel)


def _compare(found, expected, rel: float) -> int:
    got = [tuple(_norm(v) for v in r) for r in found]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row counts differ: got {len(got)}, expected {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n got      {g}\n expected {w}"
    return len(got)
