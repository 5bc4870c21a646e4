"""Reshaping between one column per group (wide) and one row per group (long)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseshare.domains import GROUPS
from caseshare.functions.sql import ident, literal


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Unpivot columns into (name, value) rows; null values are kept as rows."""
    return df.unpivot(list(keys), list(cols), name, value)


def explode_groups(df: DataFrame, keys: Sequence[str], fields: dict[str, str],
                   groups: Sequence[str] = GROUPS, group_col: str = "sex_race") -> DataFrame:
    """Turn per-group wide columns into one row per group, several values per row.

    ``fields`` maps an output column to a column-name template with ``{g}`` for the
    group, e.g. ``{"population": "{g}", "observed_count": "obs_{g}"}``. Runs as a
    row-local generator, without a shuffle, and keeps nulls.
    """
    structs = ", ".join(
        "named_struct(" + ", ".join(
            [f"{literal(group_col)}, {literal(g)}"]
            + [f"{literal(out)}, {ident(template.format(g=g))}" for out, template in fields.items()]) + ")"
        for g in groups)
    return df.selectExpr(*[ident(k) for k in keys], f"inline(array({structs}))")


def stack_series(df: DataFrame, keys: Sequence[str], series: dict[str, str],
                 name: str = "DataSet", value: str = "n") -> DataFrame:
    """Stack several value columns into (series label, value) rows, keeping nulls.

    ``series`` maps a column to its label, e.g. ``{"census_share": "Census Proportion"}``.
    """
    structs = ", ".join(
        f"named_struct({literal(name)}, {literal(label)}, {literal(value)}, CAST({ident(col)} AS DOUBLE))"
        for col, label in series.items())
    return df.selectExpr(*[ident(k) for k in keys], f"inline(array({structs}))")


def select_family(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Key columns plus the family of columns whose names start with ``prefix``."""
    return df.select(*keys, *[c for c in df.columns if c.startswith(prefix) and c not in keys])
