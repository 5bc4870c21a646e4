"""Case rates per resident, made comparable between groups of different age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import AGE_BANDS, GROUPS
from caseshare.functions.keys import parse_code, state_of_fips
from caseshare.functions.sql import ident, literal
from caseshare.operators.filters import census_slice
from caseshare.operators.reshape import explode_groups
from caseshare.plans.compare import grouped_cases

RATE_BASE = 100_000
BANDS = range(len(AGE_BANDS))


def _banded_cases(cases: DataFrame) -> DataFrame:
    """One row per state code with the cases of every group in every band, ``n<band>_<group>``."""
    counts = [f"count_if(age_group = {literal(age)} AND sex_race = {literal(g)}) AS {ident(f'n{b}_{g}')}"
              for b, age in enumerate(AGE_BANDS) for g in GROUPS]
    banded = grouped_cases(cases).where(F.col("age_group").isin(list(AGE_BANDS)))
    return banded.groupBy(state_of_fips("county_fips_code").alias("__state")).agg(*map(F.expr, counts))


def _banded_residents(census: DataFrame) -> DataFrame:
    """One row per state with the residents of every group in every band, ``r<band>_<group>``.

    A suppressed cell makes its sum null, and so does a band without census rows.
    """
    sums = []
    for b, (first, last) in enumerate(AGE_BANDS.values()):
        inside = f"AGEGRP BETWEEN {first} AND {last}"
        sums += [f"CASE WHEN count_if({inside} AND {ident(c)} IS NULL) = 0 "
                 f"THEN sum({ident(c)}) FILTER (WHERE {inside}) END AS {ident(f'r{b}_{c}')}"
                 for c in ("TOT_POP", *GROUPS)]
    sums += [f"CASE WHEN count({ident(g)}) = count(1) THEN sum({ident(g)}) END AS {ident(f'r_{g}')}"
             for g in GROUPS]
    return census_slice(census).groupBy(parse_code("STATE").alias("STATE")).agg(*map(F.expr, sums))


def age_standardised_rates(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census state and group: cases per 100,000 residents, crude and age-standardised.

    The standardised rate weighs the rate of each age band by the band's share of all the
    nation's adults, so that an older group does not look more affected for its age alone.
    Cases need one of the adult age bands; a ``Missing`` age has no band. A rate is null
    where residents it needs are suppressed or none, and in states without cases.

    Cases and residents are each reduced to one row per state before they meet; only those
    rows pass through the window that adds up the nation.
    """
    nation = [f"sum(r{b}_TOT_POP) OVER ()" for b in BANDS]
    residents = _banded_residents(census).selectExpr(
        "*", *[f"{nation[b]} / ({' + '.join(nation)}) AS w{b}" for b in BANDS])
    joined = residents.join(_banded_cases(cases), F.col("STATE").cast("bigint") == F.col("__state"), "left")
    fields = {"n": "n_{g}", "residents": "r_{g}"}
    for b in BANDS:
        fields |= {f"n{b}": f"n{b}_{{g}}", f"r{b}": f"r{b}_{{g}}"}
    totals = [f"{' + '.join(ident(f'n{b}_{g}') for b in BANDS)} AS {ident(f'n_{g}')}" for g in GROUPS]
    long = explode_groups(joined.selectExpr("*", *totals),
                          ["STATE", "__state", *[f"w{b}" for b in BANDS]], fields)
    weighted = " + ".join(f"w{b} * try_divide(CAST(n{b} AS DOUBLE), CAST(r{b} AS DOUBLE))" for b in BANDS)
    return long.selectExpr(
        "STATE", "sex_race", "coalesce(n, 0L) AS cases", "residents",
        f"try_divide({RATE_BASE}D * n, CAST(residents AS DOUBLE)) AS crude_rate",
        f"{RATE_BASE}D * ({weighted}) AS standardised_rate")
