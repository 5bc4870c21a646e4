"""Counts per state, shares per county and labelled poverty estimates, worked out by hand on made-up rows."""

from __future__ import annotations

from caseshare.plans.cases import observed_shares, state_rollup
from caseshare.sources.covariates import label_rurality
from tests.helpers import CASE_SCHEMA, case_rows


def cases(spark):
    return spark.createDataFrame(
        case_rows(36001, "WA_MALE", 3) + case_rows(36999, "WA_MALE", 2) + case_rows(36001, "BA_FEMALE", 1)
        + case_rows(1001, "BA_FEMALE", 1) + case_rows(None, "WA_MALE", 4)
        + case_rows(36001, "WA_MALE", 5, age="0 - 17 years") + case_rows(2001, "WA_MALE", 5, age="0 - 17 years"),
        CASE_SCHEMA)


def test_counties_roll_up_to_their_state(spark):
    got = {(r.STATE, r.sex_race): r.n for r in state_rollup(cases(spark)).collect()}
    assert {k: n for k, n in got.items() if n} == {(36, "WA_MALE"): 5, (36, "BA_FEMALE"): 1, (1, "BA_FEMALE"): 1}
    assert len(got) == 24       # minors are left out, and with them the state that has no other cases
    rounded = {(r.STATE, r.sex_race): r.n for r in state_rollup(cases(spark), as_written=True).where("n > 0").collect()}
    assert rounded == {(36, "WA_MALE"): 3, (37, "WA_MALE"): 2, (36, "BA_FEMALE"): 1, (1, "BA_FEMALE"): 1}


def test_shares_within_a_county(spark):
    got = {(r.county_fips_code, r.sex_race): (r.n, r.observed_share) for r in observed_shares(cases(spark)).collect()}
    assert got[36001, "WA_MALE"] == (3, 0.75) and got[36001, "BA_FEMALE"] == (1, 0.25)
    assert got[36001, "AA_MALE"] == (0, 0) and got[None, "WA_MALE"] == (4, 1) and len(got) == 48


def test_poverty_estimates_get_the_labels_of_their_own_scheme(spark):
    poverty = spark.createDataFrame([(1001, 2, 1), (1003, 1, 2), (1005, 9, None)],
                                    "fips int, rural_urban_continuum_code int, urban_influence_code int")
    codes = spark.createDataFrame(
        [("rural_urban_2013", 1, "Large metro"), ("rural_urban_2013", 2, "Small metro"),
         ("rural_urban_2013", 2, "Small metro"), ("urban_influence_2013", 1, "Core"),
         ("urban_influence_2013", 2, "Fringe"), ("rural_urban_2003", 9, "Outdated")],
        "code_scheme string, code int, description string")
    got = sorted((r.rural_urban_continuum_code, r.rural_urban_label, r.urban_influence_label)
                 for r in label_rurality(poverty, codes).collect())
    assert got == [(1, "Large metro", "Fringe"), (2, "Small metro", "Core"), (9, None, None)]
