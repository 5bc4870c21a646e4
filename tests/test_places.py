"""How case rows name their place, worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from caseshare.plans import cases as case_plans
from caseshare.plans import quality
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows


def test_places_that_match_no_lookup_are_counted_per_state(spark):
    rows = (case_rows(36001, "WA_MALE", 3, "NY", state_code=36)       # all well
            + case_rows(36999, "WA_MALE", 2, "NY", state_code=36)     # no such county
            + case_rows(None, "WA_MALE", 4, "ny", state_code=36)      # no county, odd spelling
            + case_rows(36001, "WA_MALE", 1, "NY ", state_code=36)    # odd spelling
            + case_rows(None, "WA_MALE", 5, None)                     # no place at all
            + case_rows(72001, "WA_MALE", 1, "PR", state_code=72))    # a state that the lookup lacks
    census = spark.createDataFrame(census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 1}) * 2,
                                   CENSUS_SCHEMA)
    codes = spark.createDataFrame([(36, "NY", "New York")], "state_fips int, state_abbr string, state_name string")
    got = quality.geography_reconciliation(spark.createDataFrame(rows, CASE_SCHEMA), census, codes).collect()
    assert {r.state_fips_code: tuple(r)[1:] for r in got} == {36: (10, 4, 2, 5), None: (5, 5, 0, 0), 72: (1, 0, 1, 1)}


def test_case_geographies_count_eligible_cases_alone(spark):
    rows = (case_rows(36001, "BA_FEMALE", 3, state_code=36) + case_rows(36001, "WA_MALE", 2, state_code=36)
            + case_rows(36003, "WA_MALE", 9, state_code=36, age="0 - 17 years") + case_rows(None, "WA_MALE", 1))
    got = case_plans.case_geographies(spark.createDataFrame(rows, CASE_SCHEMA)).collect()
    assert {tuple(r)[:2]: tuple(r)[2] for r in got} == {(36, 36001): 5, (None, None): 1}
