"""One county with 1,000 residents and 200 eligible cases, worked out by hand.

The county, its residents and its cases are made up for the test.
"""

from __future__ import annotations

import pytest

from caseshare.plans import compare, fit
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows

POPULATION = {"WA_MALE": 300, "WA_FEMALE": 300, "BA_MALE": 100, "BA_FEMALE": 100, "NA_MALE": 25}
CASES = {"WA_MALE": 50, "WA_FEMALE": 50, "BA_MALE": 30, "BA_FEMALE": 35}
OTHERS = ["IA_MALE", "IA_FEMALE", "AA_MALE", "AA_FEMALE", "NA_FEMALE", "TOM_MALE", "TOM_FEMALE"]


@pytest.fixture(scope="module")
def tables(spark):
    pop = dict(POPULATION, **{g: 25 for g in OTHERS})
    census = spark.createDataFrame(census_rows("36", "001", "New York", "Albany County", pop), CENSUS_SCHEMA)
    rows = []
    for g, n in dict(CASES, **{g: 5 for g in OTHERS}).items():
        rows += case_rows(36001, g, n)
    cases = spark.createDataFrame(rows, CASE_SCHEMA)
    return cases, census


def test_shares_and_gaps(tables):
    cases, census = tables
    got = {r.sex_race: r for r in compare.comparison(cases, census, "county").collect()}
    assert len(got) == 12
    assert got["WA_MALE"].census_share == pytest.approx(0.3)
    assert got["WA_MALE"].observed_share == pytest.approx(0.25)
    assert got["BA_FEMALE"].gap == pytest.approx(0.075)
    assert got["NA_MALE"].observed_count == 0
    assert got["NA_MALE"].gap == pytest.approx(-0.025)
    assert got["TOM_FEMALE"].gap == pytest.approx(0.0, abs=1e-12)
    assert sum(r.observed_share for r in got.values()) == pytest.approx(1.0)
    assert sum(r.gap for r in got.values()) == pytest.approx(0.0, abs=1e-12)


def test_goodness_of_fit(tables):
    cases, census = tables
    (row,) = fit.county_fit(cases, census).collect()
    assert row.status == "ok"
    assert row.statistic == pytest.approx(24.583333, abs=1e-6)
    assert row.dof == 11
    assert row.p_value == pytest.approx(0.010486, abs=1e-6)


def test_independence_as_written(tables):
    cases, census = tables
    (row,) = fit.county_independence_as_written(cases, census).collect()
    assert row.status == "ok"
    assert row.statistic == pytest.approx(24.0, abs=1e-9)
    assert row.dof == 8
    assert row.p_value == pytest.approx(0.002292, abs=1e-6)
