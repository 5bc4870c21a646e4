"""Case-side steps on their own: eligible rows, recoding, counts per county and state.

Each count is a single hash aggregate over the line list. Its map-side partial step
emits one row per key and task, so a county holding a large share of all rows does not
produce a large shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import group_key, race_code, state_of_fips
from caseshare.operators.aggregates import count_cases, group_counts_wide
from caseshare.operators.filters import exclude_rows, known_adult_cases, pick_rows
from caseshare.operators.reshape import explode_groups
from caseshare.plans.compare import grouped_cases
from caseshare.sources.cases import ANALYSIS_COLUMNS


def known_adults(cases: DataFrame) -> DataFrame:
    """Rows with known sex and race and a non-minor age group, the five analysis columns."""
    return known_adult_cases(cases).select(*ANALYSIS_COLUMNS)


def recoded_known_adults(cases: DataFrame) -> DataFrame:
    """Known adult rows with the race name replaced by its census code.

    ``race_code`` is null for names outside the six (never the text ``NA``), and
    ``sex_race`` (``WA_MALE`` ...) is null with it.
    """
    rows = known_adult_cases(cases)
    return rows.select("res_state", "county_fips_code", "age_group", "sex",
                       race_code("race").alias("race_code"),
                       group_key("race", "sex").alias("sex_race"))


def group_counts(cases: DataFrame) -> DataFrame:
    """Known adult rows counted per county key, sex and race value, as written."""
    return count_cases(known_adult_cases(cases), ["county_fips_code", "sex", "race"])


def wide_group_counts(cases: DataFrame, key: str = "county_fips_code") -> DataFrame:
    """Per key seen among eligible cases: one count column per group (0 if none)."""
    return group_counts_wide(grouped_cases(cases), [key])


def completed_group_counts(cases: DataFrame, key: str = "county_fips_code") -> DataFrame:
    """Per key seen among eligible cases, all twelve groups with their counts, absent as 0."""
    return explode_groups(wide_group_counts(cases, key), [key], {"n": "{g}"})


def observed_shares(cases: DataFrame, key: str = "county_fips_code") -> DataFrame:
    """Per key seen among eligible cases: each group's count and share of the key's total."""
    wide = wide_group_counts(cases, key)
    total = sum((F.col(g) for g in GROUPS[1:]), F.col(GROUPS[0]))
    long = explode_groups(wide.withColumn("__total", total), [key, "__total"], {"n": "{g}"})
    return long.select(key, "sex_race", "n",
                       F.try_divide(F.col("n").cast("double"), F.col("__total").cast("double"))
                       .alias("observed_share"))


def state_rollup(cases: DataFrame, as_written: bool = False) -> DataFrame:
    """Eligible counts per state and group; the state comes from the county key.

    Rows without a county key have no state and are left out.
    """
    with_state = (grouped_cases(cases)
                  .where(F.col("county_fips_code").isNotNull())
                  .select(state_of_fips("county_fips_code", as_written).alias("STATE"), "sex_race"))
    wide = group_counts_wide(with_state, ["STATE"])
    return explode_groups(wide, ["STATE"], {"n": "{g}"})


def case_geographies(cases: DataFrame) -> DataFrame:
    """Distinct (state code, county key) pairs among eligible cases, with their counts."""
    return count_cases(grouped_cases(cases), ["state_fips_code", "county_fips_code"])


def cases_for_states(cases: DataFrame, abbreviations) -> DataFrame:
    """Rows whose reported state abbreviation is one of ``abbreviations`` (exact match).

    A DataFrame of abbreviations holds at most one row per state, so Spark broadcasts it.
    """
    return pick_rows(cases, "res_state", abbreviations).select(*ANALYSIS_COLUMNS)


def cases_excluding_counties(cases: DataFrame, skipped) -> DataFrame:
    """Rows outside the skipped county keys; rows without a county key are kept.

    A DataFrame of skipped keys holds at most one row per county, so Spark's size check
    broadcasts it and the line list is not shuffled by county (one county may hold a
    large share of it).
    """
    return exclude_rows(cases, "county_fips_code", skipped).select(*ANALYSIS_COLUMNS)


def state_of_county_keys(cases: DataFrame) -> DataFrame:
    """Per distinct county key: the state by floor division and by the legacy rounding."""
    keys = cases.select("county_fips_code").where(F.col("county_fips_code").isNotNull()).distinct()
    return keys.select("county_fips_code",
                       state_of_fips("county_fips_code").alias("state"),
                       state_of_fips("county_fips_code", as_written=True).alias("state_as_written"))
