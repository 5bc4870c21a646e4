"""Representation month by month, for the nation and per state, and whether it changed.

Each period's eligible cases are counted per group in one hash aggregate (a partial step
per task, so a busy month or a county holding a large share of the rows costs no extra
shuffle), and every period is set beside census shares: the 2019 national shares, or the
state's own. Tests of homogeneity ask whether the mix of groups differs between periods.

The national census shares are one aggregated row. They are attached to every month as a
scalar subquery, evaluated once and read as a constant, so there is no join (and no
cross product) between months and the census, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import state_of_fips
from caseshare.functions.labels import group_label
from caseshare.functions.sql import ident, literal
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.reshape import explode_groups
from caseshare.operators.stats import independence_test
from caseshare.plans.compare import grouped_cases
from caseshare.plans.population import national_residents, state_residents


def national_census_shares(census: DataFrame) -> DataFrame:
    """One row, one column ``shares``: a struct of the twelve national census shares."""
    fields = ", ".join(
        f"{literal(g)}, try_divide(CAST({ident(g)} AS DOUBLE), CAST(TOT_POP AS DOUBLE))" for g in GROUPS)
    return national_residents(census).selectExpr(f"named_struct({fields}) AS shares")


def monthly_wide(cases: DataFrame, census: DataFrame, period: str = "case_month") -> DataFrame:
    """One row per period seen among eligible cases: ``observed_total``, and for every
    group G ``obs_G`` (eligible cases, 0 if none) and ``cs_G`` (national census share).

    Eligible cases without a period form a period of their own (null), so the periods'
    counts add up to the national count.
    """
    counts = group_counts_wide(grouped_cases(cases).select(period, "sex_race"), [period], prefix="obs_")
    census_shares = national_census_shares(census).select("shares").scalar()
    total = " + ".join(ident(f"obs_{g}") for g in GROUPS)
    wide = counts.select(ident(period), F.expr(total).alias("observed_total"),
                         *[ident(f"obs_{g}") for g in GROUPS], census_shares.alias("__census"))
    return wide.selectExpr(ident(period), "observed_total", *[ident(f"obs_{g}") for g in GROUPS],
                           *[f"__census.{ident(g)} AS {ident(f'cs_{g}')}" for g in GROUPS])


def monthly_national_representation(cases: DataFrame, census: DataFrame, period: str = "case_month") -> DataFrame:
    """Per period seen among eligible cases and per group: the period's case share beside
    the national census share.

    Columns: ``period`` (``case_month`` by default), ``sex_race``, ``graph_name``,
    ``observed_count``, ``observed_total`` (the period's eligible cases),
    ``observed_share``, ``census_share`` and ``gap`` (observed minus census share;
    positive means over-represented among that period's cases). Every period has all
    twelve groups, absent ones with count 0; see :func:`monthly_wide` for the periods.
    """
    wide = monthly_wide(cases, census, period)
    long = explode_groups(wide, [period, "observed_total"], {"observed_count": "obs_{g}", "census_share": "cs_{g}"})
    return long.select(
        period, "sex_race", group_label("sex_race").alias("graph_name"),
        "observed_count", "observed_total",
        F.try_divide(F.col("observed_count").cast("double"), F.col("observed_total").cast("double"))
        .alias("observed_share"),
        "census_share",
    ).withColumn("gap", F.col("observed_share") - F.col("census_share"))


def monthly_homogeneity(cases: DataFrame, period: str = "case_month") -> DataFrame:
    """Did the case mix change over time? One national test of homogeneity across periods.

    Pearson's chi-square test of independence between period and group on the table of
    eligible case counts (periods x groups). It needs no census shares, so a suppressed
    census cell cannot void it. Cases without a period belong to none and are left out.

    One row: ``periods`` and ``groups`` (levels seen), ``observed_total`` (cases tested),
    ``statistic``, ``dof``, ``p_value``, ``cramers_v`` (effect size from 0, no change,
    to 1) and ``status`` (``single_level`` when fewer than two periods or groups occur).
    The case rows are reduced to one count per (period, group) before any exchange; the
    margins and the final sum run over those few cells only.
    """
    rows = grouped_cases(cases).where(F.col(period).isNotNull()).select(period, "sex_race")
    tested = independence_test(rows, [], period, "sex_race", with_size=True)
    return tested.select(F.col("x_levels").alias("periods"), F.col("y_levels").alias("groups"),
                         F.col("n").alias("observed_total"), "statistic", "dof", "p_value", "cramers_v",
                         "status")


def state_monthly_homogeneity(cases: DataFrame, census: DataFrame, period: str = "case_month") -> DataFrame:
    """Per census state: did the state's case mix change over time?

    The test of :func:`monthly_homogeneity` on each state's own periods x groups table. A
    case's state is its county key floor-divided by 1000, as in the state comparison;
    cases without a county key or a period are left out. Every census state gets a row;
    one without testable cases has status ``single_level`` and null results.

    Columns: ``STATE``, ``STNAME``, then the columns of :func:`monthly_homogeneity`. The
    case rows are reduced to one count per (state, period, group) before any exchange,
    so a state holding a large share of all cases costs no more shuffle than another.
    """
    rows = (grouped_cases(cases)
            .where(F.col(period).isNotNull() & F.col("county_fips_code").isNotNull())
            .select(state_of_fips("county_fips_code").alias("__state"), period, "sex_race"))
    tested = independence_test(rows, ["__state"], period, "sex_race", with_size=True)
    states = state_residents(census).select("STATE", "STNAME")
    joined = states.join(tested, states["STATE"].cast("bigint") == tested["__state"], "left")
    return joined.select(
        "STATE", "STNAME",
        F.coalesce(F.col("x_levels"), F.lit(0)).alias("periods"),
        F.coalesce(F.col("y_levels"), F.lit(0)).alias("groups"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("observed_total"),
        "statistic", "dof", "p_value", "cramers_v",
        F.coalesce(F.col("status"), F.lit("single_level")).alias("status"))


def state_monthly_representation(cases: DataFrame, census: DataFrame, period: str = "case_month") -> DataFrame:
    """Per census state, period and group: the state's case share in that period beside
    the group's share of the state's 2019 census population.

    A case's state is its county key floor-divided by 1000, as in the state comparison;
    cases without a county key, or whose state is not in the census, are left out. A
    state has a row for each period seen among its eligible cases (null for cases
    without one), each with all twelve groups. Columns: ``STATE``, ``STNAME``,
    ``period``, ``sex_race``, ``graph_name``, ``observed_count``, ``observed_total``,
    ``observed_share``, ``census_share`` and ``gap``.

    Cases are counted per (state, period) in one hash aggregate and joined with the
    census state totals, both sides bounded by states x periods, so the join never sees
    case rows.
    """
    rows = (grouped_cases(cases).where(F.col("county_fips_code").isNotNull())
            .select(state_of_fips("county_fips_code").alias("__key"), period, "sex_race"))
    counts = group_counts_wide(rows, ["__key", period], prefix="obs_")
    states = state_residents(census)
    joined = states.join(counts, states["STATE"].cast("bigint") == counts["__key"], "inner")
    total = " + ".join(ident(f"obs_{g}") for g in GROUPS)
    wide = joined.selectExpr(
        "STATE", "STNAME", ident(period), f"{total} AS observed_total", *[ident(f"obs_{g}") for g in GROUPS],
        *[f"try_divide(CAST({ident(g)} AS DOUBLE), CAST(TOT_POP AS DOUBLE)) AS {ident(f'cs_{g}')}"
          for g in GROUPS])
    long = explode_groups(wide, ["STATE", "STNAME", period, "observed_total"],
                          {"observed_count": "obs_{g}", "census_share": "cs_{g}"})
    return long.select(
        "STATE", "STNAME", period, "sex_race", group_label("sex_race").alias("graph_name"),
        "observed_count", "observed_total",
        F.try_divide(F.col("observed_count").cast("double"), F.col("observed_total").cast("double"))
        .alias("observed_share"),
        "census_share",
    ).withColumn("gap", F.col("observed_share") - F.col("census_share"))

