"""Cases and residents at every level of geography, sex, race and age, with all subtotals."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import AGE_BANDS, COUNT_COLUMNS, GROUPS, RACE_CODE_ORDER, SEX_SUFFIX
from caseshare.functions.keys import county_fips, parse_code, state_of_fips
from caseshare.functions.sql import literal
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.filters import census_slice
from caseshare.plans.compare import grouped_cases

ALL = "all"
NATION = 0   # area code of the nation; states have their codes, counties their keys


def _areas(state, county):
    """The areas that a place belongs to: its county, its state and the nation."""
    return F.explode(F.array(F.lit(NATION), state.cast("int"), county.cast("int"))).alias("area")


def _cells() -> Iterator[tuple[str, str, str, list[str], list[str]]]:
    """Sex, race, age, and the case and census columns that add up to them, for every total."""
    for sex, suffixes in {**{s: [x] for s, x in SEX_SUFFIX.items()}, ALL: list(SEX_SUFFIX.values())}.items():
        for race, codes in {**{c: [c] for c in RACE_CODE_ORDER}, ALL: list(RACE_CODE_ORDER)}.items():
            groups = [f"{c}_{s}" for c in codes for s in suffixes]
            published = [f"TOT_{suffixes[0]}" if sex != ALL else "TOT_POP"] if race == ALL else groups
            for age, bands in {**{a: [b] for b, a in enumerate(AGE_BANDS)}, ALL: list(range(len(AGE_BANDS)))}.items():
                yield (sex, race, age, [f"n{b}_{g}" for b in bands for g in groups],
                       [f"r{b}_{c}" for b in bands for c in published])


def case_totals_all_levels(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per area, sex, race and age, each also ``all``: the cases and the residents.

    ``area`` is 0 for the nation, a state's code or a county's key; the census decides which
    there are. Only cases with one of the adult age bands count; those without a county count
    in the nation alone. Residents are null where a cell they need is suppressed.

    The line list is read once and reduced to one row per county. Those rows are added up to
    states and the nation, and the subtotals are sums within a row.
    """
    groups = [f"n{b}_{g}" for b in range(len(AGE_BANDS)) for g in GROUPS]
    band = F.create_map(*[F.lit(x) for b, a in enumerate(AGE_BANDS) for x in (a, f"n{b}_")])
    banded = (grouped_cases(cases).where(F.col("age_group").isin(list(AGE_BANDS)))
              .select("county_fips_code", F.concat(band[F.col("age_group")], "sex_race").alias("cell")))
    counted = group_counts_wide(banded, ["county_fips_code"], "cell", groups)
    counts = (counted.select(_areas(state_of_fips("county_fips_code"), F.col("county_fips_code")), *groups)
              .groupBy(F.col("area").alias("__area")).agg(*[F.sum(g).alias(g) for g in groups]))

    sums = []
    for b, (first, last) in enumerate(AGE_BANDS.values()):
        inside = f"AGEGRP BETWEEN {first} AND {last}"
        sums += [f"CASE WHEN count_if({inside} AND {c} IS NULL) = 0 THEN sum({c}) FILTER (WHERE {inside}) END AS r{b}_{c}"
                 for c in COUNT_COLUMNS]
    residents = (census_slice(census).select(_areas(parse_code("STATE"), county_fips("STATE", "COUNTY")), "AGEGRP",
                                             *COUNT_COLUMNS).groupBy("area").agg(*map(F.expr, sums)))
    structs = ", ".join(
        f"named_struct('sex', {literal(sex)}, 'race', {literal(race)}, 'age', {literal(age)}, "
        f"'cases', coalesce({' + '.join(n)}, 0L), 'residents', {' + '.join(r)})" for sex, race, age, n, r in _cells())
    return residents.join(counts, F.col("area") == F.col("__area"), "left").selectExpr("area", f"inline(array({structs}))")
