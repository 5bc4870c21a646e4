"""How the comparison stood at the end of each month, by what had been released until then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import group_key, state_of_fips
from caseshare.functions.sql import ident
from caseshare.functions.time import month_name, month_number, utc_month
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.filters import eligible_predicate
from caseshare.operators.reshape import explode_groups
from caseshare.plans.population import national_residents, state_residents
from caseshare.session import shared_folder

NATION = 0   # stands for the whole nation among state codes


def representation_as_published(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per month of release, area and group: the case share as known then, beside the census share.

    ``as_of`` runs over every month from the first release to the last; ``STATE`` 0 is the
    nation, which also counts cases without a county. The line list is read once and reduced
    to one row per state and month of release; those rows are then added up over time.
    """
    shared_folder(cases.sparkSession)
    # Rows that aren't eligible have no group, but their releases count for the range of months.
    released = cases.select(month_number(utc_month("release_ts")).alias("month"),
                            state_of_fips("county_fips_code").alias("state"),
                            F.when(eligible_predicate(), group_key("race", "sex")).alias("sex_race"))
    monthly = group_counts_wide(released, ["state", "month"], prefix="obs_").checkpoint()
    counts = [ident(f"obs_{g}") for g in GROUPS]
    by_area = (monthly.withColumn("area", F.explode(F.array_distinct(F.array(F.lit(NATION).cast("bigint"), "state"))))
               .groupBy("area", F.col("month").alias("released")).agg(*[F.sum(c).alias(c.strip("`")) for c in counts]))

    areas = state_residents(census).drop("STNAME").unionByName(
        national_residents(census).withColumn("STATE", F.lit(NATION)))
    months = monthly.select(F.expr("sequence(min(month), max(month))")).scalar()
    dense = areas.select("*", F.explode(months).alias("month"))
    joined = dense.join(by_area, (F.col("STATE") == F.col("area")) & (F.col("month") == F.col("released")), "left")
    so_far = "OVER (PARTITION BY STATE ORDER BY month)"
    known = joined.selectExpr("month", "STATE", "TOT_POP", *map(ident, GROUPS),
                              *[f"coalesce(sum({c}) {so_far}, 0) AS {c}" for c in counts])
    long = explode_groups(known.selectExpr("*", f"{' + '.join(counts)} AS total"), ["month", "STATE", "TOT_POP", "total"],
                          {"residents": "{g}", "cases": "obs_{g}"})
    shares = long.select(month_name("month").alias("as_of"), "STATE", "sex_race", "cases",
                         F.expr("try_divide(double(cases), double(total))").alias("observed_share"),
                         F.expr("try_divide(double(residents), double(TOT_POP))").alias("census_share"))
    return shares.withColumn("gap", F.col("observed_share") - F.col("census_share"))
