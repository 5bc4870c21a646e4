"""Chart rows worked out by hand, on made-up counties."""

from __future__ import annotations

import pytest

from caseshare.plans.charts import county_chart, county_chart_for_county, gap_chart, national_chart, state_chart
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows


def test_a_county_picked_by_key_is_unambiguous(spark):
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Lake County", {"WA_MALE": 300, "BA_FEMALE": 100})
        + census_rows("36", "003", "New York", "Lake County", {"WA_MALE": 50}),
        CENSUS_SCHEMA)
    cases = spark.createDataFrame(case_rows(36001, "WA_MALE", 3) + case_rows(36003, "WA_MALE", 5), CASE_SCHEMA)
    key = spark.createDataFrame([(36001,)], "FIPS int")
    by_key = county_chart_for_county(cases, census, "NY", "New York", county_key=key).collect()
    assert len(by_key) == 24
    observed = {r.category: r.value for r in by_key if r.series != "Census Proportion"}
    census_share = {r.category: r.value for r in by_key if r.series == "Census Proportion"}
    assert observed["White (M)"] == 1.0 and census_share["White (M)"] == 0.75
    by_name = county_chart_for_county(cases, census, "NY", "New York", county_name="Lake County").collect()
    assert len(by_name) == 48


@pytest.fixture(scope="module")
def two_states(spark):
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 300, "BA_FEMALE": 100})
        + census_rows("01", "001", "Alabama", "Autauga County", {"WA_MALE": 100, "BA_FEMALE": 300}), CENSUS_SCHEMA)
    cases = spark.createDataFrame(
        case_rows(36001, "WA_MALE", 1, state_code=36) + case_rows(36001, "BA_FEMALE", 7, state_code=36)
        + case_rows(1001, "WA_MALE", 1, "AL", state_code=1) + case_rows(1001, "BA_FEMALE", 1, "AL", state_code=1),
        CASE_SCHEMA)
    return cases, census


def labels(chart, category):
    """(observed, census) label of the category per facet."""
    rows = chart.where(chart["category"] == category).collect()
    census = {r.facet: r.label for r in rows if r.series == "Census Proportion"}
    return {r.facet: (r.label, census[r.facet]) for r in rows if r.series != "Census Proportion"}


def test_charts_of_every_level(two_states):
    assert labels(national_chart(*two_states), "White (M)") == {"United States": ("20 %", "50 %")}
    want = {"New York": ("12 %", "75 %"), "Alabama": ("50 %", "25 %")}     # 1 of 8 is 12.5, rounded to even
    assert labels(state_chart(*two_states), "White (M)") == want
    assert labels(state_chart(*two_states, states=["Alabama"]), "White (M)") == {"Alabama": want["Alabama"]}
    assert labels(county_chart(*two_states), "White (M)") == {
        "Albany County (36001)": want["New York"], "Autauga County (1001)": want["Alabama"]}
    assert national_chart(*two_states).count() == 24 and county_chart(*two_states).count() == 48


def test_gap_chart_shows_observed_less_census(two_states):
    got = {(r.facet, r.category): (r.value, r.label) for r in gap_chart(*two_states).collect()}
    assert got["36001", "DIFF_M_WA"] == (-0.625, "-0.62") and got["36001", "DIFF_F_BA"] == (0.625, "0.62")
    assert got["1001", "DIFF_M_WA"] == (0.25, "0.25") and got["1001", "DIFF_F_AA"][0] == 0
    assert len(got) == 24
