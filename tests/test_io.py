"""Readers and writers: typed reads by name, CSV round trips, text counts, row numbers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caseshare.operators.ranking import number_rows
from caseshare.plans.population import county_population_profile
from caseshare.sources.cases import read_cases
from caseshare.sources.covariates import education_extract, typed_education, typed_labor
from caseshare.sources.delimited import read_profile, write_table
from caseshare.sources.census import typed_census
from caseshare.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="caseshare-io-")


def test_case_csv_read_by_name_with_blank_age(spark):
    path = os.path.join(_scratch(), "cases.csv")
    # A made-up line list with columns in an unusual order, an extra column and a blank age.
    with open(path, "w") as f:
        f.write("sex,extra,race,county_fips_code,res_state,age_group,case_month\n")
        f.write("Male,x,White,36001,NY,,2020-03\n")
        f.write("Female,y,Asian,abc,NY,18 to 49 years,2020-04\n")
    df = read_cases(spark, path, fmt="csv")
    rows = df.collect()
    assert df.columns[:5] == ["case_month", "res_state", "state_fips_code", "res_county", "county_fips_code"]
    assert rows[0].age_group is None and rows[0].county_fips_code == 36001
    assert rows[1].county_fips_code is None


def test_profile_csv_round_trip(spark, sf0001):
    profile = county_population_profile(typed_census(read_table(spark, sf0001, "county_population")))
    path = os.path.join(_scratch(), "profile")
    written = write_table(profile.orderBy(F.rand(7)), path, row_number_by=["FIPS"])
    numbers = [(r.row_number, r.FIPS) for r in written.orderBy("row_number").collect()]
    assert [n for n, _ in numbers] == list(range(1, len(numbers) + 1))
    assert [f for _, f in numbers] == sorted(f for _, f in numbers)
    header = open([os.path.join(path, p) for p in sorted(os.listdir(path)) if p.endswith(".csv")][0]).readline()
    assert header.startswith('"",') and "NA_MALE" in header
    back = read_profile(spark, path)
    want = {r.FIPS: r for r in profile.collect()}
    got = {r.FIPS: r for r in back.collect()}
    assert set(got) == set(want)
    for fips, row in want.items():
        for name in profile.columns:
            a, b = row[name], got[fips][name]
            if isinstance(a, float):
                assert b == pytest.approx(a, rel=1e-12)
            else:
                assert a == b


def test_number_rows_is_a_dense_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    rows = number_rows(df, ["k"]).collect()
    pairs = sorted((r.row_number, r.k) for r in rows)
    assert [n for n, _ in pairs] == list(range(1, 5001))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def test_education_counts_parse_thousands_separators(spark):
    raw = spark.createDataFrame([(36001, "NY", "A County", "1,193", "804", "x", None)],
                                "id bigint, state string, area_name string, less_high_school_2015_19 string, "
                                "high_school_2015_19 string, some_college_2015_19 string, bachelors_2015_19 string")
    (r,) = education_extract(raw).collect()
    assert (r.less_high_school, r.high_school, r.some_college, r.bachelors) == (1193, 804, None, None)
    state_total = spark.createDataFrame([(36000, "NY", "State", "1", "1", "1", "1")], raw.schema)
    assert education_extract(state_total).count() == 0
    assert "pct_bachelors_1970" in typed_education(raw).columns


def test_labor_area_suffix(spark):
    raw = spark.createDataFrame([(36001, "NY", "Albany County, NY"), (36003, "NY", "Allegany, County")],
                                "fips_code bigint, state string, area_name string")
    got = [r.area_name for r in typed_labor(raw).orderBy("fips").collect()]
    assert got == ["Albany County", "Allegany, County"]


def test_gaps_from_an_exported_profile_equal_gaps_from_the_census(spark, sf0001):
    from caseshare import jobs
    from caseshare.plans.gaps import gap_wide, gap_wide_from_profile
    cases, census = jobs.analysis_cases(spark, sf0001), jobs.load_census(spark, sf0001)
    path = os.path.join(_scratch(), "profile")
    write_table(county_population_profile(census), path, row_number_by=["FIPS"])
    from_profile = {r.FIPS: r for r in gap_wide_from_profile(cases, read_profile(spark, path)).collect()}
    from_census = {r.FIPS: r for r in gap_wide(cases, census).collect()}
    assert set(from_profile) == set(from_census)
    for fips, row in from_census.items():
        for name, value in row.asDict().items():
            other = from_profile[fips][name]
            assert (value is None and other is None) or other == pytest.approx(value, rel=1e-12)


def test_census_csv_keeps_zero_padded_codes(spark):
    from caseshare.domains import COUNT_COLUMNS
    from caseshare.sources.census import read_census
    path = os.path.join(_scratch(), "census.csv")
    header = ["SUMLEV", "STATE", "COUNTY", "STNAME", "CTYNAME", "YEAR", "AGEGRP"] + list(COUNT_COLUMNS)
    # A made-up census row with zero-padded codes and a blank (suppressed) NA_MALE cell.
    values = ["050", "06", "001", "Made-up State", "Made-up County", "12", "4"] + ["1"] * len(COUNT_COLUMNS)
    values[header.index("NA_MALE")] = ""
    with open(path, "w") as f:
        f.write(",".join(header) + "\n" + ",".join(values) + "\n")
    (r,) = read_census(spark, path, fmt="csv").collect()
    assert (r.STATE, r.COUNTY, r.YEAR, r.AGEGRP) == ("06", "001", 12, 4)
    assert r.NA_MALE is None and r.NA_FEMALE == 1


def test_export_round_trips_nulls_and_awkward_text(spark):
    # Blank text reads back as null, the convention of every typed reader here.
    df = spark.createDataFrame([(1, None), (2, ""), (3, "O'Brien, \"Old\" County")], "k int, name string")
    path = os.path.join(_scratch(), "names")
    write_table(df, path)
    back = {r.k: r.name for r in spark.read.csv(path, header=True, inferSchema=False).collect()}
    assert back == {"1": None, "2": None, "3": "O'Brien, \"Old\" County"}
