"""Cases among women of childbearing age, by race, beside the women living there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import AGE_BANDS, RACE_CODE_ORDER
from caseshare.functions.keys import race_code, state_of_fips
from caseshare.functions.sql import ident
from caseshare.operators.aggregates import group_counts_wide, sum_measures
from caseshare.operators.filters import eligible_cases
from caseshare.operators.reshape import explode_groups
from caseshare.plans.population import county_residents

CHILDBEARING = "18 to 49 years"


def _at_every_level(counties: DataFrame, measures: list[str], strict: bool) -> DataFrame:
    """Add up one-row-per-county measures to counties, states and the nation (code 0).

    Rows without a county key count in the nation alone.
    """
    state = state_of_fips("__county")
    levels = F.inline(F.array(
        F.struct(F.lit("county").alias("level"), F.col("__county").alias("code")),
        F.struct(F.lit("state").alias("level"), state.alias("code")),
        F.struct(F.lit("nation").alias("level"), F.lit(0).cast("bigint").alias("code"))))
    placed = counties.select(levels, *measures).where(F.col("code").isNotNull())
    return sum_measures(placed, ["level", "code"], measures, strict)


def maternal_representation(cases: DataFrame, census: DataFrame) -> DataFrame:
    """For the nation, states and counties: each race's share of cases among women of
    childbearing age beside its share of the women of that age living there.

    The census side counts ages 15 to 49. The nation counts all such cases, with or without
    a county. Shares are null where residents are suppressed or there are no cases.
    """
    first, last = AGE_BANDS[CHILDBEARING]
    women = [f"{code}_FEMALE" for code in RACE_CODE_ORDER]
    residents = county_residents(census, min_age=first, max_age=last).select(
        F.col("FIPS").cast("bigint").alias("__county"), "TOT_FEMALE", *women)
    mothers = (eligible_cases(cases).where((F.col("sex") == "Female") & (F.col("age_group") == CHILDBEARING))
               .select(F.col("county_fips_code").alias("__county"), race_code("race").alias("race_code")))
    counts = group_counts_wide(mothers, ["__county"], "race_code", RACE_CODE_ORDER, prefix="n_")
    observed = [f"n_{code}" for code in RACE_CODE_ORDER]
    joined = (_at_every_level(residents, ["TOT_FEMALE", *women], strict=True)
              .join(_at_every_level(counts, observed, strict=False), ["level", "code"], "left")
              .na.fill(0, observed)
              .selectExpr("*", f"{' + '.join(map(ident, observed))} AS total"))
    long = explode_groups(joined, ["level", "code", "TOT_FEMALE", "total"],
                          {"residents": "{g}_FEMALE", "cases": "n_{g}"}, RACE_CODE_ORDER, "race_code")
    shares = long.selectExpr(
        "level", "CAST(code AS INT) AS code", "race_code", "residents", "cases",
        "try_divide(CAST(residents AS DOUBLE), CAST(TOT_FEMALE AS DOUBLE)) AS census_share",
        "try_divide(CAST(cases AS DOUBLE), CAST(total AS DOUBLE)) AS observed_share")
    return shares.selectExpr("*", "observed_share - census_share AS gap")
