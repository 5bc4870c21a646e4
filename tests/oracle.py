"""Comparing a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "caseshare")

TABLES = ("case_reports", "county_population", "county_poverty", "county_labor", "county_education",
          "state_codes", "rurality_codes")


def sql_files() -> dict[str, str]:
    """Reference SQL files of the library, by the name of the query they state."""
    return {os.path.splitext(os.path.basename(p))[0]: p
            for p in sorted(glob.glob(os.path.join(PACKAGE, "**", "*.sql"), recursive=True))}


def run_duckdb(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return float(f"{float(value):.10g}")
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, base: str, rel: float | None = None, abs_tol: float = 1e-10) -> None:
    """The Spark result equals the SQL result: same columns and the same multiset of rows.

    Floats are compared to 10 significant digits, or, with ``rel``, row by row after
    sorting, within ``rel`` relative or ``abs_tol`` absolute difference.
    """
    columns, expected = run_duckdb(sql, base)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if rel is None:
        got = normalise(got_rows)
        want = normalise(expected)
        missing = want - got
        extra = got - want
        assert not missing and not extra, (
            f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
            f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
        return
    got = sorted((tuple(_norm_exact(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm_exact(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)


def _norm_exact(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value
