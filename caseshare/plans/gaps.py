"""Representation gaps: observed case share minus census share, per county and group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS, RACE_CODE_ORDER
from caseshare.operators.ranking import number_rows
from caseshare.operators.reshape import select_family, to_long
from caseshare.plans.compare import comparison_wide, comparison_wide_from_profile

SEX_LETTER = {"FEMALE": "F", "MALE": "M"}
SEX_WORD = {"FEMALE": "Female", "MALE": "Male"}


def gap_wide(cases: DataFrame, census: DataFrame) -> DataFrame:
    """One row per census county, 37 columns: FIPS, 12 census shares, 12 observed shares
    and 12 gaps.

    Names: ``CENSUS_F_WA`` (census share of WA_FEMALE), ``Female_WA`` (observed share),
    ``DIFF_F_WA`` (their difference); the same for ``M``/``Male``. In a county with
    eligible cases an absent group has observed share 0; in a county without any, the
    observed shares and gaps are null.
    """
    return gap_columns(comparison_wide(cases, census, "county"))


def gap_wide_from_profile(cases: DataFrame, profile: DataFrame) -> DataFrame:
    """:func:`gap_wide` with residents from a county population profile."""
    return gap_columns(comparison_wide_from_profile(cases, profile))


def gap_columns(wide: DataFrame) -> DataFrame:
    """The 37 gap-table columns of a wide county comparison."""
    cols = [F.col("FIPS")]
    for sex in ("FEMALE", "MALE"):
        cols += [F.col(f"cs_{code}_{sex}").alias(f"CENSUS_{SEX_LETTER[sex]}_{code}") for code in RACE_CODE_ORDER]
    for sex in ("FEMALE", "MALE"):
        cols += [F.col(f"os_{code}_{sex}").alias(f"{SEX_WORD[sex]}_{code}") for code in RACE_CODE_ORDER]
    for sex in ("FEMALE", "MALE"):
        cols += [(F.col(f"os_{code}_{sex}") - F.col(f"cs_{code}_{sex}")).alias(f"DIFF_{SEX_LETTER[sex]}_{code}")
                 for code in RACE_CODE_ORDER]
    return wide.select(*cols)


def gap_long(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county and group: ``Group`` (``DIFF_F_WA`` ...) and ``Diff``.

    The gap columns of the wide table, unpivoted row by row.
    """
    gaps = select_family(gap_wide(cases, census), ["FIPS"], "DIFF_")
    return to_long(gaps, ["FIPS"], gaps.columns[1:], "Group", "Diff")


def gap_summary(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county: the most over- and under-represented groups, and a disparity rank.

    ``dissimilarity`` is half the sum of absolute gaps (the share of cases that would
    have to move between groups to match the census), null for a county without eligible
    cases. Counties are ranked by it, largest first; ties are broken by FIPS. Ties between
    groups go to the group with the larger key. Computed on the wide comparison row, so
    no grouping is needed.
    """
    return summarise_gaps(comparison_wide(cases, census, "county"), ["FIPS", "CTYNAME"], "FIPS")


def state_gap_summary(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census state: the county summary's columns, keyed by STATE and STNAME and ranked
    by dissimilarity with ties broken by STATE. A case's state comes from its county key."""
    return summarise_gaps(comparison_wide(cases, census, "state"), ["STATE", "STNAME"], "STATE")


def summarise_gaps(wide: DataFrame, keys: list[str], tie_key: str) -> DataFrame:
    """:func:`measure_gaps` with ``disparity_rank``, the largest dissimilarity first."""
    return number_rows(measure_gaps(wide, keys),
                       [F.col("dissimilarity").desc_nulls_last(), F.col(tie_key).asc()], "disparity_rank")


def measure_gaps(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Per row of a wide comparison: the most over- and under-represented group and gap,
    and the dissimilarity of the case and census shares."""
    gaps = ", ".join(f"named_struct('gap', `os_{g}` - `cs_{g}`, 'group', '{g}')" for g in GROUPS)
    known = f"filter(array({gaps}), s -> s.gap IS NOT NULL)"
    key_cols = [f"`{k}`" for k in keys]
    return wide.selectExpr(*key_cols, "observed_total", f"{known} AS __gaps").selectExpr(
        *key_cols, "observed_total",
        "array_max(__gaps).group AS most_over_group", "array_max(__gaps).gap AS most_over_gap",
        "array_min(__gaps).group AS most_under_group", "array_min(__gaps).gap AS most_under_gap",
        "CASE WHEN size(__gaps) > 0 THEN aggregate(__gaps, 0D, (acc, s) -> acc + abs(s.gap)) / 2 END "
        "AS dissimilarity")
