"""Row filters over case and census tables.

All predicates are plain column comparisons, so Catalyst pushes them into the Parquet
scan and only the row groups that can match are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.domains import (ADULT_MAX_AGEGRP, ADULT_MIN_AGEGRP, CENSUS_YEAR_2019,
                               MINOR_AGE_GROUP, RACE_CODES, SENTINELS, SEX_SUFFIX)


def known_value(col: str, sentinels: Sequence[str] = SENTINELS) -> Column:
    """True when a column is non-null and none of the sentinel strings (exact match)."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(list(sentinels))


def not_minor(col: str = "age_group", minor: str = MINOR_AGE_GROUP) -> Column:
    """True for a non-null age group other than the minors' band; ``Missing`` passes."""
    c = F.col(col)
    return c.isNotNull() & (c != minor)


def keep_known(cases: DataFrame, cols: Sequence[str] = ("sex", "race"),
               sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Drop rows whose listed columns are null, ``Missing`` or ``Unknown``."""
    cond = None
    for col in cols:
        cond = known_value(col, sentinels) if cond is None else cond & known_value(col, sentinels)
    return cases.filter(cond)


def exclude_minors(cases: DataFrame, col: str = "age_group", minor: str = MINOR_AGE_GROUP) -> DataFrame:
    """Drop minors and rows without an age group; a ``Missing`` age counts as an adult."""
    return cases.filter(not_minor(col, minor))


def known_adult_cases(cases: DataFrame) -> DataFrame:
    """Rows kept for analysis: known sex and race, and an age group other than minors.

    Sex values such as ``Other`` and race values such as ``Unlisted`` pass; they are left
    out later, when rows are restricted to the twelve groups.
    """
    return exclude_minors(keep_known(cases))


def eligible_predicate() -> Column:
    """An eligible case: sex exactly Male or Female, one of the six race names, an adult.

    This is the known-adult filter restricted to the twelve groups, written as ``IN``
    lists so that the Parquet reader can skip row groups by their statistics.
    """
    return (F.col("sex").isin(list(SEX_SUFFIX)) & F.col("race").isin(list(RACE_CODES))
            & not_minor())


def eligible_cases(cases: DataFrame) -> DataFrame:
    """Cases that fall in one of the twelve sex-by-race groups and are not minors."""
    return cases.filter(eligible_predicate())


def census_slice(census: DataFrame, year: int = CENSUS_YEAR_2019, min_age: int = ADULT_MIN_AGEGRP,
                 max_age: int | None = ADULT_MAX_AGEGRP) -> DataFrame:
    """Census rows of one estimate year and an age-code range (inclusive; open if max is None).

    The defaults select 2019 and ages 15 and over; the all-ages code 0 is never inside.
    """
    cond = (F.col("YEAR") == year) & (F.col("AGEGRP") >= min_age)
    if max_age is not None:
        cond = cond & (F.col("AGEGRP") <= max_age)
    return census.filter(cond)


def as_values(value):
    """A single literal as a one-element list; lists and DataFrames unchanged."""
    if isinstance(value, (DataFrame, list, tuple, set)):
        return value
    return [value]


def pick_rows(df: DataFrame, col: str, values: Iterable | DataFrame, values_col: str | None = None) -> DataFrame:
    """Keep rows whose column equals one of the values (exact match).

    ``values`` is a list of literals, or a DataFrame whose ``values_col`` holds them; the
    latter becomes a semi join, so a choice derived from data never visits the driver.
    The join carries no broadcast hint: Spark broadcasts the values when their estimated
    size (and, under adaptive execution, their measured size) is below the broadcast
    threshold, so ``df`` is not shuffled for a short list of states or counties. Beyond
    the threshold it falls back to a sort-merge semi join whose skewed partitions
    adaptive execution splits.
    """
    if isinstance(values, DataFrame):
        vc = values_col or col
        picks = values.select(F.col(vc).alias("__pick")).distinct()
        return df.join(picks, df[col] == picks["__pick"], "left_semi")
    return df.filter(F.col(col).isin(list(values)))


def exclude_rows(df: DataFrame, col: str, values: Iterable | DataFrame, values_col: str | None = None) -> DataFrame:
    """Drop rows whose column equals one of the values; rows with a null column are kept.

    A DataFrame of values becomes an anti join, broadcast on Spark's size check as in
    :func:`pick_rows`.
    """
    if isinstance(values, DataFrame):
        vc = values_col or col
        skips = values.select(F.col(vc).alias("__skip")).where(F.col("__skip").isNotNull()).distinct()
        return df.join(skips, df[col] == skips["__skip"], "left_anti")
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))
