"""Aggregates: case counts, census sums and per-key group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.sql import ident, literal


def _sum_sql(col: str, strict: bool) -> str:
    """A sum that, when ``strict``, is null if any input row is null.

    Spark's ``sum`` skips nulls; a suppressed census cell would then silently shrink a total.
    """
    c = ident(col)
    total = f"CASE WHEN count({c}) = count(1) THEN sum({c}) END" if strict else f"sum({c})"
    return f"CAST({total} AS BIGINT) AS {c}"


def sum_measures(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str],
                 strict: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """Sum every measure per key; with ``strict`` a null in a group makes that sum null.

    ``extra`` adds further aggregate columns to the same aggregation.
    """
    aggs = list(extra) + [F.expr(_sum_sql(m, strict)) for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def grand_totals(df: DataFrame, measures: Sequence[str], strict: bool = True) -> DataFrame:
    """One row with every measure summed over the whole table."""
    aggs = [F.expr(_sum_sql(m, strict)) for m in measures]
    return df.agg(*aggs)


def count_cases(cases: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Number of rows per key combination, as ``n``; a null key is a group of its own."""
    return cases.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_counts_wide(cases: DataFrame, keys: Sequence[str | Column], group_col: str = "sex_race",
                      groups: Sequence[str] = GROUPS, prefix: str = "") -> DataFrame:
    """One row per key with one count column per group (0 when absent).

    A single hash aggregate with conditional counts: each map task emits at most one
    partial row per key, so a key holding a third of all rows costs no more shuffle than
    any other, and no pivot or second aggregation is needed.
    """
    g = ident(group_col)
    aggs = [F.expr(f"count_if({g} = {literal(grp)}) AS {ident(prefix + grp)}") for grp in groups]
    if keys:
        return cases.groupBy(*keys).agg(*aggs)
    return cases.agg(*aggs)
