"""How far cases of unknown sex or race could move a group's share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS, RACE_CODES, SENTINELS, SEX_SUFFIX, group_code, group_sex
from caseshare.functions.keys import state_of_fips
from caseshare.functions.sql import case_map, ident, literal
from caseshare.operators.filters import not_minor
from caseshare.operators.reshape import explode_groups
from caseshare.plans.population import state_residents

UNKNOWN = "?"


def _value_or_unknown(col: str, codes: dict[str, str]) -> str:
    """SQL for a column's code, ``?`` where it is unknown; other values give null."""
    return f"coalesce({case_map(ident(col), codes | dict.fromkeys(SENTINELS, UNKNOWN))}, " \
           f"CASE WHEN {ident(col)} IS NULL THEN {literal(UNKNOWN)} END)"


def representation_bounds(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census state and group: the lowest and highest share of adult cases the group can
    have, whatever the unknown sexes and races are, beside its census share.

    ``finding`` is ``over`` or ``under`` where even the least favourable reading keeps the
    group above or below its census share, else ``open``; null if a share is null.
    """
    placed = (cases.where(not_minor())
              .select(state_of_fips("county_fips_code").alias("__state"),
                      F.expr(_value_or_unknown("sex", SEX_SUFFIX)).alias("s"),
                      F.expr(_value_or_unknown("race", RACE_CODES)).alias("r"))
              .where("s IS NOT NULL AND r IS NOT NULL"))
    counts = ["count(1) AS total"]
    for g in GROUPS:
        sex, race = literal(group_sex(g)), literal(group_code(g))
        counts += [f"count_if(s = {sex} AND r = {race}) AS {ident('lo_' + g)}",
                   f"count_if(s IN ({sex}, '{UNKNOWN}') AND r IN ({race}, '{UNKNOWN}')) AS {ident('hi_' + g)}"]
    per_state = placed.groupBy("__state").agg(*map(F.expr, counts))
    joined = state_residents(census).join(per_state, F.col("STATE").cast("bigint") == F.col("__state"), "left")
    long = explode_groups(joined, ["STATE", "TOT_POP", "total"],
                          {"population": "{g}", "lo": "lo_{g}", "hi": "hi_{g}"})
    shares = long.selectExpr("STATE", "sex_race",
                             "try_divide(CAST(lo AS DOUBLE), CAST(total AS DOUBLE)) AS lower",
                             "try_divide(CAST(hi AS DOUBLE), CAST(total AS DOUBLE)) AS upper",
                             "try_divide(CAST(population AS DOUBLE), CAST(TOT_POP AS DOUBLE)) AS census_share")
    return shares.selectExpr("*", """CASE WHEN lower IS NULL OR census_share IS NULL THEN NULL
                                          WHEN lower > census_share THEN 'over'
                                          WHEN upper < census_share THEN 'under' ELSE 'open' END AS finding""")
