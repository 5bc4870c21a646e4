"""The comparison table: each group's share of eligible cases beside its census share.

One plan serves the nation, states and counties:

1. eligible cases are counted per geography key with one conditional count per group --
   a single hash aggregate whose partial (map-side) step shrinks the line list to one
   row per key and task, whatever the skew between counties;
2. the census is summed to the same key (see :mod:`caseshare.plans.population`);
3. the census side drives a left join, so every census geography gets all twelve groups
   and a geography without cases gets zero counts;
4. shares and gaps are row-local expressions on the joined wide row, and the long form
   is a row-local generator. No window and no second shuffle are needed.

Both joined sides are aggregates bounded by the number of geographies, so the join is
planned on their measured sizes by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.domains import (ADULT_MAX_AGEGRP, ADULT_MIN_AGEGRP, AGE_BANDS, CENSUS_SERIES, COUNT_COLUMNS, GROUPS,
                               OBSERVED_SERIES)
from caseshare.functions.keys import group_key, state_of_fips
from caseshare.functions.sql import ident
from caseshare.functions.labels import group_label
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.filters import as_values, eligible_cases, pick_rows
from caseshare.operators.reshape import explode_groups, stack_series
from caseshare.plans.population import county_residents, national_residents, state_residents

LEVELS = ("nation", "state", "county")

# Geography columns each level carries into its comparison table.
LEVEL_KEYS: dict[str, list[str]] = {
    "nation": [],
    "state": ["STATE", "STNAME"],
    "county": ["FIPS", "CTYNAME", "STNAME"],
}

# Native Hawaiian/Pacific Islander groups, whose case counts the legacy county comparison
# set to zero.
NA_GROUPS = ("NA_MALE", "NA_FEMALE")


def grouped_cases(cases: DataFrame) -> DataFrame:
    """Eligible cases with their group key ``sex_race`` (``WA_MALE`` ...)."""
    return eligible_cases(cases).withColumn("sex_race", group_key("race", "sex"))


def case_counts_by(cases: DataFrame, key: Column | None) -> DataFrame:
    """Eligible case counts per key, one ``obs_<group>`` column per group.

    ``key`` is an expression over the case columns (the county key, or the state derived
    from it); rows whose key is null form a group of their own. With ``key=None`` the
    result is one national row.
    """
    grouped = grouped_cases(cases).select(*([key.alias("__key")] if key is not None else []), "sex_race")
    return group_counts_wide(grouped, ["__key"] if key is not None else [], prefix="obs_")


def census_ages(ages: Sequence[str] | None) -> dict[str, int]:
    """The census age codes that adjoining case age bands span; all adults for None."""
    if ages is None:
        return {"min_age": ADULT_MIN_AGEGRP, "max_age": ADULT_MAX_AGEGRP}
    bands = list(AGE_BANDS)
    places = sorted({bands.index(a) for a in ages if a in AGE_BANDS})
    if not places or len(places) != len(set(ages)) or places[-1] - places[0] != len(places) - 1:
        raise ValueError(f"ages {list(ages)} are not adjoining bands of {bands}")
    return {"min_age": AGE_BANDS[bands[places[0]]][0], "max_age": AGE_BANDS[bands[places[-1]]][1]}


def _geography(census: DataFrame, level: str, as_written: bool,
               ages: Sequence[str] | None) -> tuple[DataFrame, Column | None]:
    """Census residents at ``level`` and the expression that keys a case to it."""
    span = census_ages(ages)
    if level == "county":
        return county_residents(census, as_written=as_written, **span), F.col("county_fips_code")
    if level == "state":
        return state_residents(census, **span), state_of_fips("county_fips_code", as_written)
    if level == "nation":
        return national_residents(census, **span), None
    raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")


def comparison_wide(cases: DataFrame, census: DataFrame, level: str = "county",
                    as_written: bool = False, ages: Sequence[str] | None = None) -> DataFrame:
    """One row per census geography with, for every group G:

    ``G`` residents, ``obs_G`` eligible cases (0 if none), ``cs_G`` census share and
    ``os_G`` observed share; plus ``TOT_POP`` and ``observed_total``.

    ``as_written=True`` reproduces the legacy method of earlier analyses: at county level
    the key of states below 10 is state x 10000 + county and Native Hawaiian/Pacific
    Islander case counts are 0 (also in the denominator); at state level the case's state
    is its county key / 1000 rounded half to even.

    ``ages`` limits both sides to adjoining age bands of the line list; by default all
    adults count, cases with a ``Missing`` age among them.
    """
    geo, case_key = _geography(census, level, as_written, ages)
    if ages is not None:
        cases = pick_rows(cases, "age_group", ages)
    return compare_counts(geo, case_counts_by(cases, case_key), level, as_written)


def comparison_wide_from_profile(cases: DataFrame, profile: DataFrame) -> DataFrame:
    """:func:`comparison_wide` at county level, with the residents taken from a county
    population profile (FIPS, CTYNAME and the 15 counts, e.g. read back from an export)
    instead of the census estimate file."""
    geo = profile.select(F.col("FIPS").cast("int").alias("FIPS"), "CTYNAME",
                         F.lit(None).cast("string").alias("STNAME"), *COUNT_COLUMNS)
    return compare_counts(geo, case_counts_by(cases, F.col("county_fips_code")), "county")


def compare_counts(geo: DataFrame, counts: DataFrame, level: str, as_written: bool = False) -> DataFrame:
    """Join census residents at ``level`` with per-key case counts and compute the shares.

    ``counts`` has ``obs_<group>`` columns and, below the nation, the case-side key in
    ``__key``; it can come from a batch aggregate or from a stream's running counts.
    """
    keys = LEVEL_KEYS[level]
    obs_cols = [f"obs_{g}" for g in GROUPS]
    if level == "nation":
        # Two one-row aggregates: stack them and take each column's single value.
        stacked = geo.unionByName(counts, allowMissingColumns=True)
        joined = stacked.agg(*[F.max(c).alias(c) for c in geo.columns],
                             *[F.max(c).alias(c) for c in obs_cols])
    else:
        geo_key = F.col("FIPS") if level == "county" else F.col("STATE")
        if as_written and level == "county":
            # The legacy keys of states below 10 are no county's, or another state's county's.
            geo_key = F.when(F.col("STATE").cast("int") >= 10, geo_key)
        joined = geo.join(counts, geo_key.cast("bigint") == counts["__key"], "left").drop("__key")
    # One projection computes counts, total and shares, so the plan is analysed once.
    observed = {g: f"CAST(coalesce(`obs_{g}`, 0) AS BIGINT)" for g in GROUPS}
    if as_written and level == "county":
        observed.update({g: "CAST(0 AS BIGINT)" for g in NA_GROUPS})
    total = " + ".join(f"({observed[g]})" for g in GROUPS)
    return joined.selectExpr(
        *[ident(k) for k in keys], "TOT_POP", f"{total} AS observed_total", *[ident(g) for g in GROUPS],
        *[f"{observed[g]} AS `obs_{g}`" for g in GROUPS],
        *[f"try_divide(CAST(`{g}` AS DOUBLE), CAST(TOT_POP AS DOUBLE)) AS `cs_{g}`" for g in GROUPS],
        *[f"try_divide(CAST({observed[g]} AS DOUBLE), CAST({total} AS DOUBLE)) AS `os_{g}`" for g in GROUPS])


def comparison_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """One row per geography and group: population, observed_count, both shares and gap.

    ``gap`` = observed share - census share; positive means over-represented among cases.
    """
    long = explode_groups(wide, keys + ["observed_total"], {
        "population": "{g}", "observed_count": "obs_{g}",
        "census_share": "cs_{g}", "observed_share": "os_{g}"})
    return long.selectExpr("*", "observed_share - census_share AS gap")


def comparison(cases: DataFrame, census: DataFrame, level: str = "county",
               as_written: bool = False, ages: Sequence[str] | None = None) -> DataFrame:
    """The long comparison table at ``level`` (see :func:`comparison_wide`)."""
    return comparison_long(comparison_wide(cases, census, level, as_written, ages), LEVEL_KEYS[level])


def county_report(cases: DataFrame, census: DataFrame, state_abbr: str, state_name: str,
                  county: str | None = None, ages: Sequence[str] | None = None) -> DataFrame:
    """The county comparison of one state, or of one of its counties, for chosen ages.

    Cases are chosen by the reported state abbreviation, residents by state and county
    name, all matched exactly.
    """
    places = pick_rows(census, "STNAME", [state_name])
    if county is not None:
        places = pick_rows(places, "CTYNAME", [county])
    long = comparison(pick_rows(cases, "res_state", [state_abbr]), places, "county", ages=ages)
    return long.select("FIPS", "sex_race", "population", "observed_count", "census_share",
                       "observed_share", "gap")


def representation(long: DataFrame, keys: list[str]) -> DataFrame:
    """The chart-ready comparison: 24 rows per geography, census and observed series.

    Columns: keys, ``sex_race``, ``DataSet`` (series label), ``n`` (the share) and
    ``graph_name`` (the group's display label).
    """
    stacked = stack_series(long, keys + ["sex_race"],
                           {"census_share": CENSUS_SERIES, "observed_share": OBSERVED_SERIES})
    return stacked.withColumn("graph_name", group_label("sex_race"))


def national_representation(cases: DataFrame, census: DataFrame) -> DataFrame:
    """For the nation: each group's share of adult cases beside its census share."""
    return representation(comparison(cases, census, "nation"), [])


def state_representation(cases: DataFrame, census: DataFrame, as_written: bool = False) -> DataFrame:
    """Per census state. A case's state comes from its county key, so cases without a
    county count in the nation but in no state; states need not sum to the nation."""
    rep = representation(comparison(cases, census, "state", as_written), ["STNAME"])
    return rep.select("STNAME", "sex_race", "DataSet", "n", "graph_name")


def county_representation(cases: DataFrame, census: DataFrame, as_written: bool = False) -> DataFrame:
    """Per census county; case keys that match no census county are left out."""
    rep = representation(comparison(cases, census, "county", as_written), ["FIPS", "CTYNAME"])
    return rep.select("FIPS", "CTYNAME", "sex_race", "DataSet", "n", "graph_name")


def county_representation_for_state(cases: DataFrame, census: DataFrame, state_abbr, state_name) -> DataFrame:
    """County comparison of one state: cases chosen by abbreviation, census by name.

    ``state_abbr`` and ``state_name`` are literals or one-column DataFrames (a choice
    derived from data), matched exactly.
    """
    picked_cases = pick_rows(cases, "res_state", as_values(state_abbr))
    picked_census = pick_rows(census, "STNAME", as_values(state_name))
    return county_representation(picked_cases, picked_census)
