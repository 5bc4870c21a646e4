"""Census residents by county, state and nation, and the county population profile.

Residents are the census rows of 2019 and ages 15 and over, summed per geography. A
suppressed (null) cell makes that geography's sum null rather than silently smaller.
Every level groups the sliced census rows straight to its own key, in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import (ADULT_MAX_AGEGRP, ADULT_MIN_AGEGRP, CENSUS_YEAR_2019, COUNT_COLUMNS,
                               GROUPS, PROFILE_SHARE_COLUMNS, RACE_CODE_ORDER)
from caseshare.functions.keys import county_fips, parse_code
from caseshare.operators.aggregates import grand_totals, sum_measures
from caseshare.operators.filters import census_slice
from caseshare.operators.reshape import explode_groups


def _sliced(census: DataFrame, year: int, min_age: int, max_age: int | None) -> DataFrame:
    return census_slice(census, year, min_age, max_age)


def county_residents(census: DataFrame, year: int = CENSUS_YEAR_2019, min_age: int = ADULT_MIN_AGEGRP,
                     max_age: int | None = ADULT_MAX_AGEGRP, as_written: bool = False) -> DataFrame:
    """One row per census county (distinct STATE, COUNTY): FIPS, names and the 15 sums.

    Columns: FIPS int, STATE, COUNTY, STNAME, CTYNAME, then TOT_POP ... TOM_FEMALE.
    ``as_written=True`` keys states below 10 as state x 10000 + county.
    """
    sliced = _sliced(census, year, min_age, max_age)
    per_county = sum_measures(sliced, ["STATE", "COUNTY"], COUNT_COLUMNS,
                              extra=[F.min("STNAME").alias("STNAME"), F.min("CTYNAME").alias("CTYNAME")])
    return per_county.select(
        county_fips("STATE", "COUNTY", as_written).cast("int").alias("FIPS"),
        "STATE", "COUNTY", "STNAME", "CTYNAME", *COUNT_COLUMNS)


def state_residents(census: DataFrame, year: int = CENSUS_YEAR_2019, min_age: int = ADULT_MIN_AGEGRP,
                    max_age: int | None = ADULT_MAX_AGEGRP) -> DataFrame:
    """One row per state (STATE as int, STNAME) with the 15 sums over its counties."""
    sliced = _sliced(census, year, min_age, max_age)
    return sum_measures(sliced, [parse_code("STATE").alias("STATE"), "STNAME"], COUNT_COLUMNS)


def national_residents(census: DataFrame, year: int = CENSUS_YEAR_2019, min_age: int = ADULT_MIN_AGEGRP,
                       max_age: int | None = ADULT_MAX_AGEGRP) -> DataFrame:
    """One row with the 15 sums over every county."""
    return grand_totals(_sliced(census, year, min_age, max_age), COUNT_COLUMNS)


def clean_population(census: DataFrame) -> DataFrame:
    """The county population table: FIPS, CTYNAME and the 15 counts of 2019, ages 15+."""
    return county_residents(census).select("FIPS", "CTYNAME", *COUNT_COLUMNS)


def share(numerator: str, denominator: str):
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def population_profile(county_totals: DataFrame) -> DataFrame:
    """Add 20 shares to county totals: each sex and group of TOT_POP, each race of TOT_FEMALE.

    Shares are fractions from 0 to 1; a share is null when its numerator or denominator
    is null or the denominator is 0.
    """
    shares = {"PCT_MALE": share("TOT_MALE", "TOT_POP"), "PCT_FEMALE": share("TOT_FEMALE", "TOT_POP")}
    shares.update({f"PCT_{g}": share(g, "TOT_POP") for g in GROUPS})
    shares.update({f"PCT_BY_F_{code}_FEMALE": share(f"{code}_FEMALE", "TOT_FEMALE")
                   for code in RACE_CODE_ORDER})
    return county_totals.select("FIPS", "CTYNAME", *COUNT_COLUMNS,
                                *[expr.alias(name) for name, expr in shares.items()])


def county_population_profile(census: DataFrame) -> DataFrame:
    """County population profile straight from the census estimate file."""
    return population_profile(clean_population(census))


def census_shares_long(census: DataFrame) -> DataFrame:
    """Per county and group: residents and their share of the county's TOT_POP."""
    counties = county_residents(census)
    with_shares = counties.select("FIPS", "TOT_POP", *GROUPS,
                                  *[share(g, "TOT_POP").alias(f"share_{g}") for g in GROUPS])
    return explode_groups(with_shares, ["FIPS"], {"population": "{g}", "census_share": "share_{g}"})


def county_keys(census: DataFrame) -> DataFrame:
    """Per distinct (STATE, COUNTY): the county key and the legacy key."""
    pairs = census.select("STATE", "COUNTY").distinct()
    return pairs.select("STATE", "COUNTY",
                        county_fips("STATE", "COUNTY").cast("int").alias("fips"),
                        county_fips("STATE", "COUNTY", as_written=True).cast("int").alias("fips_as_written"))
