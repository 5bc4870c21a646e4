"""Reports with figures worked out by hand. All cases and residents are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from caseshare.plans import all_levels, counties, late_cases, published
from tests.helpers import CENSUS_SCHEMA, RACE_NAME, census_rows

SCHEMA = "case_month string, county_fips_code bigint, age_group string, sex string, race string, release_ts timestamp"


def cases(spark, rows):
    """Rows of (case month, county, group, release month, number), all aged 65 or more."""
    made = []
    for month, fips, group, released, n in rows:
        code, sex = group.rsplit("_", 1)
        year, number = map(int, released.split("-"))
        made += [(month, fips, "65+ years", sex.capitalize(), RACE_NAME.get(code, "Unlisted"),
                  dt.datetime(year, number, 3, tzinfo=dt.timezone.utc))] * n
    return spark.createDataFrame(made, SCHEMA)


def census(spark, places):
    rows = []
    for state, county, groups in places:
        rows += census_rows(state, county, f"State {state}", f"County {county}", groups, agegrp=14)
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def test_comparison_stands_as_it_was_published(spark):
    rows = cases(spark, [("2021-01", 1001, "WA_MALE", "2021-02", 3), ("2021-01", 1001, "BA_MALE", "2021-04", 1),
                         ("2021-01", None, "BA_MALE", "2021-02", 1), ("2021-01", 1001, "XX_MALE", "2021-05", 1)])
    got = {(r.as_of, r.STATE, r.sex_race): r for r in published.representation_as_published(
        rows, census(spark, [("01", "001", {"WA_MALE": 50, "BA_MALE": 50}), ("02", "001", {"WA_MALE": 100})])).collect()}
    months = ["2021-02", "2021-03", "2021-04", "2021-05"]
    assert len(got) == 4 * 3 * 12
    assert [got[m, 1, "BA_MALE"].observed_share for m in months] == [0, 0, 0.25, 0.25]
    assert [got[m, 0, "BA_MALE"].cases for m in months] == [1, 1, 2, 2]
    assert [got[m, 0, "BA_MALE"].observed_share for m in months] == [0.25, 0.25, 0.4, 0.4]
    assert got["2021-02", 0, "BA_MALE"].gap == 0 and got["2021-02", 2, "WA_MALE"].observed_share is None


def test_late_reports_are_expected_as_earlier_months_had_them(spark):
    rows = cases(spark, [("2021-01", 1, "WA_MALE", "2021-01", 10), ("2021-01", 1, "WA_MALE", "2021-02", 10),
                         ("2021-01", 1, "WA_MALE", "2021-03", 5), ("2021-02", 1, "WA_MALE", "2021-02", 10),
                         ("2021-02", 1, "WA_MALE", "2021-03", 20), ("2021-03", 1, "WA_MALE", "2021-03", 8),
                         ("2021-03", 1, "AA_MALE", "2021-03", 8)])
    got = {(r.case_month, r.sex_race): r for r in late_cases.expected_late_cases(rows).collect()}
    # From lag 0 to 1 counts grew from 20 to 50, from lag 1 to 2 from 20 to 25.
    assert [got[m, "WA_MALE"].expected for m in ("2021-01", "2021-02", "2021-03")] == pytest.approx([25, 37.5, 25])
    assert got["2021-03", "AA_MALE"].expected == 8 and got["2021-03", "WA_MALE"].expected_share == pytest.approx(25 / 33)
    assert len(got) == 36 and got["2021-03", "WA_MALE"].reported_share == 0.5


def test_expected_cases_come_close_to_releases_held_back(spark, sf001):
    """Hiding the last year of releases, the expectation is nearer to the final count than the count then was."""
    from caseshare import jobs
    rows = jobs.analysis_cases(spark, sf001, ("case_month", "release_ts"))
    recent = "case_month BETWEEN '2021-08' AND '2021-12'"
    then = late_cases.expected_late_cases(rows.where("release_ts < '2022-01-01'")).where(recent).collect()
    final = late_cases.expected_late_cases(rows).where(recent).selectExpr("sum(reported)").first()[0]
    reported, expected = sum(r.reported for r in then), sum(r.expected for r in then)
    assert reported < final and abs(expected - final) < abs(reported - final)


def test_subtotals_of_all_levels(spark):
    rows = cases(spark, [("2021-01", 1001, "WA_MALE", "2021-02", 3), ("2021-01", 1999, "WA_FEMALE", "2021-02", 2),
                         ("2021-01", None, "BA_MALE", "2021-02", 1)])
    got = {(r.area, r.sex, r.race, r.age): (r.cases, r.residents) for r in all_levels.case_totals_all_levels(
        rows, census(spark, [("01", "001", {"WA_MALE": 5, "BA_FEMALE": 2}), ("01", "003", {"WA_MALE": 4})])).collect()}
    assert len(got) == 4 * 84
    assert got[1001, "Male", "WA", "65+ years"] == (3, 5) and got[1003, "all", "all", "65+ years"] == (0, 4)
    assert got[1, "all", "WA", "65+ years"] == (5, 9) and got[0, "all", "all", "65+ years"] == (6, 11)
    assert got[0, "all", "all", "all"] == (6, None)     # no census rows for the younger ages


def test_small_counties_lean_on_their_state(spark):
    rows = cases(spark, [("2021-01", 1001, "WA_MALE", "2021-02", 900), ("2021-01", 1001, "BA_MALE", "2021-02", 100),
                         ("2021-01", 1003, "WA_MALE", "2021-02", 200), ("2021-01", 1003, "BA_MALE", "2021-02", 800),
                         ("2021-01", 1005, "BA_MALE", "2021-02", 2)])
    half = {"WA_MALE": 50, "BA_MALE": 50}
    got = {(r.FIPS, r.sex_race): r for r in counties.steadied_county_ratios(
        rows, census(spark, [("01", c, half) for c in ("001", "003", "005", "007")])).collect()}
    small, large = got[1005, "BA_MALE"], got[1003, "BA_MALE"]
    mean = 902 / 1001
    assert (small.ratio, large.ratio, small.expected) == (2, 1.6, 1)
    assert large.steadied_ratio == pytest.approx(1.6, abs=0.01) and mean < small.steadied_ratio < 1.5
    assert got[1007, "BA_MALE"].steadied_ratio is None and got[1001, "AA_MALE"].ratio is None


def test_a_gap_splits_into_its_parts(spark):
    # Both groups get their county's share of cases exactly: all of the gap lies between the counties.
    rows = [("2021-01", 1001, "WA_MALE", "2021-02", 80), ("2021-01", 1001, "BA_MALE", "2021-02", 20),
            ("2021-01", 1003, "WA_MALE", "2021-02", 60), ("2021-01", 1003, "BA_MALE", "2021-02", 240)]
    places = census(spark, [("01", "001", {"WA_MALE": 80, "BA_MALE": 20}), ("01", "003", {"WA_MALE": 20, "BA_MALE": 80}),
                            ("01", "005", {"WA_MALE": 999})])
    got = {r.sex_race: r for r in counties.gap_decomposition(cases(spark, rows), places).collect()}["BA_MALE"]
    assert (got.observed_share, got.census_share) == (0.65, 0.5)
    assert (got.between_counties, got.within_counties) == pytest.approx((0.15, 0))
    # The same cases the other way round within the second county: the gap arises there.
    rows[2:] = [("2021-01", 1003, "BA_MALE", "2021-02", 100)]
    got = {r.sex_race: r for r in counties.gap_decomposition(cases(spark, rows), places).collect()}["BA_MALE"]
    assert (got.between_counties, got.within_counties) == pytest.approx((0, 0.1))
