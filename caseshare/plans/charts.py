"""Chart-ready rows: facet, category, series, value and a printed label.

These carry the data of the bar charts that compare census and case shares; drawing is
left to whatever plotting tool reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.functions.keys import county_fips
from caseshare.functions.labels import decimal_label, percent_label
from caseshare.operators.filters import as_values, pick_rows
from caseshare.plans import compare
from caseshare.plans.gaps import gap_long

NATION_FACET = "United States"


def chart_rows(representation: DataFrame, facet: Column) -> DataFrame:
    """Chart rows from a representation table (``sex_race``, ``DataSet``, ``n``, ``graph_name``)."""
    return representation.select(
        facet.alias("facet"), F.col("graph_name").alias("category"), F.col("DataSet").alias("series"),
        F.col("n").alias("value"), percent_label("n").alias("label"))


def national_chart(cases: DataFrame, census: DataFrame) -> DataFrame:
    return chart_rows(compare.national_representation(cases, census), F.lit(NATION_FACET))


def state_chart(cases: DataFrame, census: DataFrame, states=None) -> DataFrame:
    """State chart rows, faceted by state name; ``states`` optionally picks state names
    (a list, or a DataFrame with column ``STNAME``)."""
    rep = compare.state_representation(cases, census)
    if states is not None:
        rep = pick_rows(rep, "STNAME", states)
    return chart_rows(rep, F.col("STNAME"))


def county_chart(cases: DataFrame, census: DataFrame) -> DataFrame:
    """County chart rows, faceted by ``CTYNAME (FIPS)``."""
    rep = compare.county_representation(cases, census)
    return chart_rows(rep, F.concat(F.col("CTYNAME"), F.lit(" ("), F.col("FIPS").cast("string"), F.lit(")")))


def county_chart_for_county(cases: DataFrame, census: DataFrame, state_abbr, state_name, county_name=None,
                            county_key=None) -> DataFrame:
    """Chart rows of one county within one state, faceted by its name.

    Cases are those reported with the state's abbreviation; the census rows those of the
    state's name and of the county, picked by ``county_name`` or, when given, by
    ``county_key`` (the county FIPS), which stays unambiguous if two counties of a state
    share a name. Arguments are literals or one-column DataFrames (``res_state``,
    ``STNAME``, ``CTYNAME``, ``FIPS``) derived from data.
    """
    picked_cases = pick_rows(cases, "res_state", as_values(state_abbr))
    picked_census = pick_rows(census, "STNAME", as_values(state_name))
    if county_key is not None:
        keyed = picked_census.withColumn("__fips", county_fips("STATE", "COUNTY"))
        picked_census = pick_rows(keyed, "__fips", as_values(county_key), values_col="FIPS").drop("__fips")
    else:
        picked_census = pick_rows(picked_census, "CTYNAME", as_values(county_name))
    rep = compare.county_representation(picked_cases, picked_census)
    return chart_rows(rep, F.col("CTYNAME"))


def gap_chart(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Gap chart rows: facet FIPS, category ``DIFF_F_WA`` ..., series ``Diff``, 2-place label."""
    gaps = gap_long(cases, census)
    return gaps.select(F.col("FIPS").cast("string").alias("facet"), F.col("Group").alias("category"),
                       F.lit("Diff").alias("series"), F.col("Diff").alias("value"),
                       decimal_label("Diff").alias("label"))
