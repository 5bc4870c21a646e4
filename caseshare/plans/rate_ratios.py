"""Case rates of each race and sex, compared where local conditions are alike."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import RACE_CODE_ORDER
from caseshare.operators.regression import poisson_regression
from caseshare.operators.reshape import explode_groups
from caseshare.plans.compare import comparison_wide
from caseshare.session import shared_folder

BASE_RACE = "WA"
CONDITIONS = ("est_poverty_pct", "unemployment_rate_2020", "income", "bachelors")


def _conditions(poverty: DataFrame, labor: DataFrame, education: DataFrame) -> DataFrame:
    """Per county: poverty and unemployment rate, income in units of 10,000, and graduates in per cent."""
    return (poverty.select(F.col("fips").cast("bigint").alias("place"), "est_poverty_pct")
            .join(labor.select(F.col("fips_code").cast("bigint").alias("place"), "unemployment_rate_2020",
                               (F.col("median_household_income_2019") / 10_000).alias("income")), "place")
            .join(education.select(F.col("id").cast("bigint").alias("place"),
                                   F.col("pct_bachelors_2015_19").alias("bachelors")), "place").na.drop())


def adjusted_rate_ratios(cases: DataFrame, census: DataFrame, poverty: DataFrame, labor: DataFrame,
                         education: DataFrame) -> DataFrame:
    """Per term of a Poisson regression over counties and groups: coefficient, std_error and rate_ratio.

    The race terms compare with White residents and ``FEMALE`` with men, the local conditions
    held fixed. Counties without eligible cases or without one of the conditions are left out,
    and so are groups without known residents. A fit without a unique finite maximum is logged
    and gives nulls.
    """
    spark = cases.sparkSession
    shared_folder(spark)
    # Stored first, as Catalyst takes long to carry filters through the wide table's expressions.
    wide = comparison_wide(cases, census, "county").checkpoint().where("observed_total > 0")
    long = explode_groups(wide, ["FIPS"], {"cases": "obs_{g}", "residents": "{g}"}).where("residents > 0")
    races = [r for r in RACE_CODE_ORDER if r != BASE_RACE]
    rows = (long.join(_conditions(poverty, labor, education), F.col("FIPS").cast("bigint") == F.col("place"))
            .select("cases", "residents", F.col("sex_race").endswith("_FEMALE").cast("int").alias("FEMALE"),
                    *[F.col("sex_race").startswith(f"{r}_").cast("int").alias(r) for r in races], *CONDITIONS).checkpoint())
    terms = ["FEMALE", *races, *CONDITIONS]
    fitted = poisson_regression(rows, "cases", "residents", terms)
    if fitted is None:
        logging.getLogger(__name__).warning("the regression of case rates has no unique finite maximum")
    names = ["intercept", *terms]
    found = ([(t, float(c), float(e), math.exp(c)) for t, c, e in zip(names, *fitted)] if fitted
             else [(t, None, None, None) for t in names])
    return spark.createDataFrame(found, "term string, coefficient double, std_error double, rate_ratio double")
