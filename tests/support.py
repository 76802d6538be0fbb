"""Helpers shared by the tests: DuckDB over the raw exports and a tolerant
row comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from marketfin.sources.raw import RAW_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for export in RAW_TABLES:
        con.execute(f"CREATE VIEW {export} AS SELECT * FROM read_parquet('{folder}/{export}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 4):.4f}" if math.isfinite(v) else str(v)))
        else:
            key.append((1, str(v)))
    return key


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
              rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two row lists, as readable messages."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(same(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            problems.append(f"row {i}: {ra} != {re_}")
            if len(problems) > 5:
                break
    return problems
