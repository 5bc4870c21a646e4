"""County covariates beside the census and the fit results.

Joins are keyed by county FIPS and driven by the census county list; covariate rows for
counties not in the census are ignored. Covariate tables hold one row per county, so
Spark broadcasts them on its own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.functions.keys import parse_count
from caseshare.operators.regression import least_squares
from caseshare.plans.population import county_residents
from caseshare.sources.covariates import EDUCATION_LEVELS, education_count_columns


def _poverty_rate(poverty: DataFrame) -> DataFrame:
    return poverty.select(F.col("fips").cast("bigint").alias("__fips"),
                          F.col("est_poverty_pct").cast("double").alias("est_poverty_pct"))


def _labor(labor: DataFrame) -> DataFrame:
    return labor.select(F.col("fips_code").cast("bigint").alias("__fips"),
                        F.col("unemployment_rate_2020").cast("double").alias("unemployment_rate_2020"),
                        F.col("median_household_income_2019").cast("bigint").alias("median_household_income_2019"))


def _bachelors_share(education: DataFrame, period: str = "2015_19") -> DataFrame:
    counts = [parse_count(F.col(c)) for c in education_count_columns(period)]
    bachelors = counts[EDUCATION_LEVELS.index("bachelors")]
    total = counts[0] + counts[1] + counts[2] + counts[3]
    return education.select(F.col("id").cast("bigint").alias("__fips"),
                            F.try_divide(bachelors.cast("double"), total.cast("double")).alias("bachelors_share"))


def _attach(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right, F.col("FIPS").cast("bigint") == right["__fips"], "left").drop("__fips")


def attach_covariates(counties: DataFrame, poverty: DataFrame, labor: DataFrame, education: DataFrame) -> DataFrame:
    """Add the four covariates to rows keyed by ``FIPS``; null where a table lacks the county."""
    return _attach(_attach(_attach(counties, _poverty_rate(poverty)), _labor(labor)), _bachelors_share(education))


def covariate_profile(census: DataFrame, poverty: DataFrame, labor: DataFrame, education: DataFrame) -> DataFrame:
    """Per census county: adult population beside poverty rate, 2020 unemployment,
    median household income and the share of adults with a bachelor's degree."""
    counties = county_residents(census).select("FIPS", "CTYNAME", "TOT_POP")
    out = attach_covariates(counties, poverty, labor, education)
    return out.select("FIPS", "CTYNAME", "TOT_POP", "est_poverty_pct", "unemployment_rate_2020",
                      "median_household_income_2019", "bachelors_share")


def fit_with_covariates(fit: DataFrame, poverty: DataFrame, labor: DataFrame) -> DataFrame:
    """Per county fit result beside its poverty rate and 2020 unemployment rate."""
    out = _attach(_attach(fit, _poverty_rate(poverty)), _labor(labor).drop("median_household_income_2019"))
    return out.select("FIPS", "statistic", "dof", "p_value", "status", "est_poverty_pct", "unemployment_rate_2020")


# Covariates against which county disparity is compared.
DISPARITY_COVARIATES = ("est_poverty_pct", "unemployment_rate_2020", "median_household_income_2019",
                        "bachelors_share")


def disparity_profile(county_gaps: DataFrame, covariates: DataFrame) -> DataFrame:
    """Per census county: observed cases and dissimilarity beside the county covariates.

    ``county_gaps`` is the per-county gap summary; ``covariates`` the covariate profile.
    """
    gaps = county_gaps.select("FIPS", "observed_total", "dissimilarity")
    return (covariates.join(gaps, "FIPS", "left")
            .select("FIPS", "CTYNAME", "TOT_POP", "observed_total", "dissimilarity", *DISPARITY_COVARIATES))


def disparity_correlations(profile: DataFrame) -> DataFrame:
    """One row per covariate: the number of counties with both values and the Pearson
    correlation between county dissimilarity and that covariate (null below 2 counties)."""
    long = profile.selectExpr(
        "dissimilarity",
        "stack({n}, {pairs}) AS (covariate, value)".format(
            n=len(DISPARITY_COVARIATES),
            pairs=", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in DISPARITY_COVARIATES)))
    both = long.where(F.col("dissimilarity").isNotNull() & F.col("value").isNotNull())
    return (long.select("covariate").distinct()
            .join(both.groupBy("covariate").agg(F.count(F.lit(1)).alias("counties"),
                                                F.corr("dissimilarity", "value").alias("correlation")),
                  "covariate", "left")
            .select("covariate", F.coalesce("counties", F.lit(0)).cast("bigint").alias("counties"),
                    F.when(F.col("counties") >= 2, F.col("correlation")).alias("correlation")))


def disparity_regression(wide: DataFrame, poverty: DataFrame, labor: DataFrame, education: DataFrame) -> DataFrame:
    """Which local conditions go with over-representation of people of colour among cases,
    each with the others held fixed: least squares over counties.

    ``wide`` is the wide county comparison. The outcome is the White share of residents
    minus the White share of cases, so it is positive where people of colour are
    over-represented. Counties lacking it or a covariate are left out.
    """
    outcome = wide.selectExpr(
        "FIPS", "try_divide(CAST(WA_MALE + WA_FEMALE AS DOUBLE), CAST(TOT_POP AS DOUBLE))"
                " - try_divide(CAST(obs_WA_MALE + obs_WA_FEMALE AS DOUBLE), CAST(observed_total AS DOUBLE))"
                " AS over_representation")
    counties = attach_covariates(outcome, poverty, labor, education)
    return least_squares(counties, "over_representation", DISPARITY_COVARIATES, counted_as="counties")
