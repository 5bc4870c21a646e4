"""Data-quality reports: how case rows name their place, and which rows the comparisons leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.domains import MINOR_AGE_GROUP, RACE_CODES, SEX_SUFFIX
from caseshare.functions.rows import row_digest
from caseshare.operators.filters import eligible_predicate
from caseshare.plans.population import county_keys


def _census_counties(census: DataFrame) -> DataFrame:
    """The distinct county keys of the census as ``__fips``, each marked ``__known``."""
    return (county_keys(census).select(F.col("fips").cast("bigint").alias("__fips"))
            .where(F.col("__fips").isNotNull()).distinct()
            .withColumn("__known", F.lit(True)))


def geography_reconciliation(cases: DataFrame, census: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per reported state code (null is its own row): how many case rows name their place
    in a way that does not match the census and state lookups.

    ``rows`` all rows; ``no_county`` rows without a county key; ``unknown_county`` rows
    whose county key is no census county; ``odd_state`` rows whose state abbreviation
    differs (exactly, case and spaces included) from the lookup's for that state code,
    or whose state code has no lookup row.

    The line list is first reduced to one row per distinct (state code, county key,
    abbreviation) with its row count -- a partial aggregate, so the shuffle carries a few
    thousand rows whatever the size of the list -- and only that is joined to the census
    county keys and the state lookup.
    """
    combos = (cases.groupBy("state_fips_code", "county_fips_code", "res_state")
              .agg(F.count(F.lit(1)).alias("__rows")))
    known_counties = _census_counties(census)
    lookup = (state_codes.select(F.col("state_fips").cast("int").alias("__st"),
                                 F.col("state_abbr").alias("__abbr"))
              .dropDuplicates(["__st"]))
    joined = (combos
              .join(known_counties, combos["county_fips_code"] == known_counties["__fips"], "left")
              .join(lookup, combos["state_fips_code"] == lookup["__st"], "left"))
    rows = F.col("__rows")
    no_county = F.col("county_fips_code").isNull()
    unknown = F.col("county_fips_code").isNotNull() & F.col("__known").isNull()
    odd_state = F.col("res_state").isNotNull() & (
        F.col("__st").isNull() | ~F.col("res_state").eqNullSafe(F.col("__abbr")))
    return joined.groupBy("state_fips_code").agg(
        F.sum(rows).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(no_county, rows)), F.lit(0)).cast("bigint").alias("no_county"),
        F.coalesce(F.sum(F.when(unknown, rows)), F.lit(0)).cast("bigint").alias("unknown_county"),
        F.coalesce(F.sum(F.when(odd_state, rows)), F.lit(0)).cast("bigint").alias("odd_state"),
    )


def exclusion_report(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per reported state code (null is its own row): how many case rows the comparisons
    leave out, and why; a row may count under several reasons.

    ``repeated`` counts rows beyond the first of equal ones, over every column of ``cases``.
    For that all rows are shuffled, each as a 128-bit digest with its place and reasons, and
    spread over the digests, so never skewed by a large county; the counts then shrink to one
    row per state and county.
    """
    sex, race, age = F.col("sex"), F.col("race"), F.col("age_group")
    reasons = {"no_sex": sex.isNull() | ~sex.isin(list(SEX_SUFFIX)),
               "no_race": race.isNull() | ~race.isin(list(RACE_CODES)),
               "no_age": age.isNull(), "minors": age == MINOR_AGE_GROUP, "eligible": eligible_predicate()}
    bits = {name: 1 << i for i, name in enumerate(reasons)}
    why = sum((F.when(reasons[name], bit).otherwise(0) for name, bit in bits.items()), F.lit(0))

    def where(name: str) -> Column:
        return F.sum(F.when(F.col("__why").bitwiseAND(bits[name]) > 0, F.col("__n")).otherwise(0)).alias(name)

    digest = row_digest(cases.columns)
    short = cases.select("state_fips_code", "county_fips_code", why.alias("__why"),
                         digest["a"].alias("__a"), digest["b"].alias("__b"))
    per_county = (short.groupBy(*short.columns).agg(F.count(F.lit(1)).alias("__n"))
                  .groupBy("state_fips_code", "county_fips_code")
                  .agg(F.sum("__n").alias("rows"), F.sum(F.col("__n") - 1).alias("repeated"), *map(where, reasons)))
    placed = (per_county.join(_census_counties(census), F.col("county_fips_code") == F.col("__fips"), "left")
              .withColumn("placed", F.when(F.col("__known"), F.col("eligible")).otherwise(0)))
    measures = ["rows", "repeated", "no_sex", "no_race", "no_age", "minors", "eligible", "placed"]
    return placed.groupBy("state_fips_code").agg(*[F.sum(m).alias(m) for m in measures])
