"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    try:
        return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only by floating-point rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same(df, root: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    missing, extra = _pair_close(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
