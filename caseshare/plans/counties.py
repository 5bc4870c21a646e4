"""What single counties contribute: ratios with chance taken out, and the parts of a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import state_of_fips
from caseshare.functions.sql import ident
from caseshare.operators.reshape import explode_groups
from caseshare.plans.compare import comparison_wide
from caseshare.plans.hidden_cells import fill_from_sex_totals


def steadied_county_ratios(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county and group: cases, cases expected from its census share, and their ratio.

    A few cases more or less make a small county's ratio jump. ``steadied_ratio`` draws it
    towards the state's ratio for the group, by the share of its variance that chance explains
    (empirical Bayes): small counties lean on their state, large ones stand for themselves.
    Ratios are null where nothing is expected or residents are suppressed.
    """
    wide = comparison_wide(cases, census, "county")
    long = explode_groups(wide, ["FIPS", "TOT_POP", "observed_total"], {"cases": "obs_{g}", "residents": "{g}"})
    counties = long.selectExpr("FIPS", "sex_race", "cases",
                               "try_divide(double(observed_total * residents), double(TOT_POP)) AS expected"
                               ).selectExpr("*", "try_divide(double(cases), expected) AS ratio")
    state = Window.partitionBy(state_of_fips("FIPS"), "sex_race")
    # Counties without a ratio have no part in their state's figures.
    used = F.when(F.col("ratio").isNotNull(), F.col("expected"))
    total = F.sum(used).over(state)
    mean = F.sum(F.when(F.col("ratio").isNotNull(), F.col("cases"))).over(state) / total
    known = counties.select("*", total.alias("total"), mean.alias("m"), F.count("ratio").over(state).alias("k"))
    spread = F.sum(F.col("expected") * (F.col("ratio") - F.col("m")) ** 2).over(state) / F.col("total")
    own = F.greatest(F.lit(0.0), spread - F.col("m") * F.col("k") / F.col("total"))
    weight = F.when(F.col("a") > 0, F.col("a") / (F.col("a") + F.col("m") / F.col("expected"))).otherwise(0.0)
    return known.withColumn("a", own).select(
        "FIPS", "sex_race", "cases", "expected", "ratio",
        F.when(F.col("ratio").isNotNull(), F.col("m") + weight * (F.col("ratio") - F.col("m"))).alias("steadied_ratio"))


def gap_decomposition(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per group: the national gap, split into a part between counties and a part within them.

    If every county's cases mirrored its residents, groups would still differ where they live
    in counties that were hit harder: that is ``between_counties``. The rest arises
    ``within_counties``. Only census counties with eligible cases count. A suppressed cell is
    taken from the total of its sex; counties where that can't be done are left out.
    """
    wide = comparison_wide(cases, fill_from_sex_totals(census, negative=True), "county")
    known = wide.where(" AND ".join(f"{ident(g)} IS NOT NULL" for g in GROUPS) + " AND observed_total > 0")
    mirrored = "sum(observed_total * try_divide(double({g}), double(TOT_POP)))"
    nation = known.agg(
        *[F.expr(f"try_divide(double(sum(obs_{g})), double(sum(observed_total))) AS observed_{g}") for g in GROUPS],
        *[F.expr(f"try_divide(double(sum({g})), double(sum(TOT_POP))) AS census_{g}") for g in GROUPS],
        *[F.expr(f"try_divide({mirrored.format(g=g)}, double(sum(observed_total))) AS mirrored_{g}") for g in GROUPS])
    long = explode_groups(nation, [], {"observed_share": "observed_{g}", "census_share": "census_{g}", "m": "mirrored_{g}"})
    return long.selectExpr("sex_race", "observed_share", "census_share", "observed_share - census_share AS gap",
                           "m - census_share AS between_counties", "observed_share - m AS within_counties")
