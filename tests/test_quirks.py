"""One small case per semantic decision: keys, rounding, zeroing, filters, nulls, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import county_fips, state_of_fips
from caseshare.functions.labels import percent_label
from caseshare.operators.stats import independence_test, goodness_of_fit
from caseshare.plans import compare, fit, population
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows


def test_all_distinct_pairs_give_the_fixed_independence_result(spark):
    # Twelve distinct counts against twelve distinct shares.
    rows = [(1, i + 1, (i + 1) / 100.0) for i in range(12)]
    df = spark.createDataFrame(rows, "FIPS int, O bigint, s double")
    (r,) = independence_test(df, ["FIPS"], "O", "s").collect()
    assert (round(r.statistic, 6), r.dof, round(r.p_value, 6)) == (132.0, 121, 0.232908)


def test_county_key_for_small_state_codes(spark):
    df = spark.createDataFrame([("06", "001"), ("36", "001"), ("x6", "001")], "STATE string, COUNTY string")
    got = df.select(county_fips("STATE", "COUNTY").alias("k"),
                    county_fips("STATE", "COUNTY", as_written=True).alias("w")).collect()
    assert [(r.k, r.w) for r in got] == [(6001, 60001), (36001, 36001), (None, None)]


def test_state_of_county_key_floor_and_rounding(spark):
    df = spark.createDataFrame([(32510,), (6001,), (32500,), (33500,)], "f bigint")
    got = df.select(state_of_fips("f").alias("s"), state_of_fips("f", True).alias("w")).collect()
    assert [(r.s, r.w) for r in got] == [(32, 33), (6, 6), (32, 32), (33, 34)]


def _one_county(spark, cases, groups=None):
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Albany County", groups or {g: 10 for g in GROUPS}), CENSUS_SCHEMA)
    return spark.createDataFrame(cases, CASE_SCHEMA), census


def test_native_hawaiian_cases_kept_and_zeroed_as_written(spark):
    cases, census = _one_county(spark, case_rows(36001, "NA_MALE", 3) + case_rows(36001, "WA_MALE", 1))
    now = {r.sex_race: r.observed_count for r in compare.comparison(cases, census, "county").collect()}
    old = {r.sex_race: r.observed_count
           for r in compare.comparison(cases, census, "county", as_written=True).collect()}
    assert now["NA_MALE"] == 3 and old["NA_MALE"] == 0
    old_share = {r.sex_race: r.observed_share
                 for r in compare.comparison(cases, census, "county", as_written=True).collect()}
    assert old_share["WA_MALE"] == 1.0


def test_age_filter_keeps_missing_drops_minors_and_null(spark):
    rows = (case_rows(36001, "WA_MALE", 1, age="0 - 17 years") + case_rows(36001, "WA_MALE", 1, age=None)
            + case_rows(36001, "WA_MALE", 1, age="Missing"))
    cases, census = _one_county(spark, rows)
    got = {r.sex_race: r.observed_count for r in compare.comparison(cases, census, "county").collect()}
    assert got["WA_MALE"] == 1


def test_other_sex_and_unlisted_race_are_in_no_group(spark):
    rows = [("NY", 36, 36001, "18 to 49 years", "Other", "White", None),
            ("NY", 36, 36001, "18 to 49 years", "Male", "Unlisted", None),
            ("NY", 36, 36001, "18 to 49 years", "Male", "Asian", None)]
    cases, census = _one_county(spark, rows)
    got = {r.sex_race: (r.observed_count, r.observed_share)
           for r in compare.comparison(cases, census, "county").collect()}
    assert got["AA_MALE"] == (1, 1.0)
    assert got["NA_MALE"] == (0, 0.0)
    assert sum(n for n, _ in got.values()) == 1


def test_case_without_county_counts_in_nation_only(spark):
    rows = case_rows(None, "WA_MALE", 2) + case_rows(36001, "WA_MALE", 1)
    cases, census = _one_county(spark, rows)
    nation = {r.sex_race: r.observed_count for r in compare.comparison(cases, census, "nation").collect()}
    state = {r.sex_race: r.observed_count for r in compare.comparison(cases, census, "state").collect()}
    assert nation["WA_MALE"] == 3 and state["WA_MALE"] == 1


def test_county_without_cases(spark):
    cases, census = _one_county(spark, case_rows(99001, "WA_MALE", 4))
    long = compare.comparison(cases, census, "county").collect()
    assert len(long) == 12
    assert all(r.observed_count == 0 and r.observed_share is None and r.gap is None for r in long)
    (t,) = fit.county_fit(cases, census).collect()
    assert t.status == "no_cases" and t.statistic is None and t.p_value is None


def test_zero_expected_and_single_level_statuses(spark):
    df = spark.createDataFrame(
        [(1, 5, 0.0, "a"), (1, 5, 1.0, "b"), (2, 7, 1.0, "a"), (2, 0, 0.0, "b"), (3, 4, None, "a"), (3, 1, 1.0, "b")],
        "FIPS int, O bigint, s double, g string")
    got = {r.FIPS: r.status for r in goodness_of_fit(df, ["FIPS"], "O", "s").collect()}
    assert got == {1: "zero_expected", 2: "single_level", 3: "no_census"}


def test_clean_population_key_and_strict_sums(spark):
    rows = (census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 5}, agegrp=4)
            + census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 7}, agegrp=18)
            + census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 100}, agegrp=0)
            + census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 100}, year=11))
    census = spark.createDataFrame(rows, CENSUS_SCHEMA)
    (r,) = population.clean_population(census).collect()
    assert r.FIPS == 36001 and r.WA_MALE == 12 and r.TOT_POP == 12
    with_null = census.withColumn("BA_MALE", F.when(F.col("AGEGRP") == 18, F.lit(None)).otherwise(F.col("BA_MALE")))
    (r,) = population.clean_population(with_null).collect()
    assert r.BA_MALE is None and r.WA_MALE == 12


def test_labels(spark):
    df = spark.createDataFrame([(0.07,), (0.125,), (0.29,), (None,)], "v double")
    assert [r.l for r in df.select(percent_label("v").alias("l")).collect()] == ["7 %", "12 %", "29 %", None]


def test_row_wise_tests_equal_grouped_tests(spark, sf0001):
    from caseshare import jobs
    from caseshare.plans.compare import comparison
    cases, census = jobs.analysis_cases(spark, sf0001), jobs.load_census(spark, sf0001)
    long = comparison(cases, census, "county")
    grouped_fit = {r.FIPS: r for r in goodness_of_fit(long, ["FIPS"], "observed_count", "census_share").collect()}
    grouped_ind = {r.FIPS: r for r in independence_test(long, ["FIPS"], "observed_count", "census_share").collect()}
    for rows, grouped in ((fit.county_fit(cases, census).collect(), grouped_fit),
                          (fit.county_independence_as_written(cases, census).collect(), grouped_ind)):
        for r in rows:
            g = grouped.get(r.FIPS)
            if g is None:
                assert r.status == "single_level"
                continue
            assert (r.status, r.dof) == (g.status, g.dof)
            assert (r.statistic is None) == (g.statistic is None)
            if r.statistic is not None:
                assert r.statistic == pytest.approx(g.statistic, rel=1e-12)
                assert r.p_value == pytest.approx(g.p_value, rel=1e-9, abs=1e-15)


def test_profile_shares_known_values(spark):
    from caseshare.domains import COUNT_COLUMNS
    from caseshare.plans.population import population_profile
    values = {c: 0 for c in COUNT_COLUMNS}
    values.update({"TOT_POP": 259569, "TOT_FEMALE": 135386, "TOT_MALE": 259569 - 135386, "WA_FEMALE": 104885})
    row = [36001, "Made-up County"] + [values[c] for c in COUNT_COLUMNS]
    schema = "FIPS int, CTYNAME string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    (r,) = population_profile(spark.createDataFrame([row], schema)).collect()
    assert r.PCT_FEMALE == pytest.approx(0.521580003775489, abs=1e-12)
    assert r.PCT_WA_FEMALE == pytest.approx(0.404073675978256, abs=1e-12)
    assert r.PCT_BY_F_WA_FEMALE == pytest.approx(0.774710826821089, abs=1e-12)
    zero = spark.createDataFrame([[1, "Empty"] + [0] * len(COUNT_COLUMNS)], schema)
    (z,) = population_profile(zero).collect()
    assert z.PCT_MALE is None and z.PCT_BY_F_NA_FEMALE is None
