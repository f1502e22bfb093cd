"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "crawl_lines",
    "state_lines",
    "crawl_deltas",
    "crawl_removals",
    "site_pages",
    "site_links",
]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple], digits: int = 11) -> tuple[bool, str]:
    """Multiset equality after rounding doubles to ``digits`` significant digits.

    Rounding can put two nearly equal values on either side of a cut; rows
    that still differ are compared value by value with a relative tolerance.
    """
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    if len(only_a) == len(only_b):
        rest_a = sorted(only_a, key=repr)
        rest_b = sorted(only_b, key=repr)
        if all(_close(x, y) for x, y in zip(rest_a, rest_b)):
            return True, ""
    return False, f"only in Spark ({len(only_a)}): {only_a[:3]}\nonly in DuckDB ({len(only_b)}): {only_b[:3]}"


def _close(x, y, rel: float = 1e-9) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-300)
    return x == y
