"""The command line lists the analyses and runs one into a new folder."""

from __future__ import annotations

import os
import tempfile

from caseshare.__main__ import available_jobs, main
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows


def test_lists_every_analysis(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "state_representation" in out and "county_fit_test" in out
    assert "load_cases" not in out and len(available_jobs()) >= 50


def test_runs_one_analysis(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="caseshare-cli-"), "national")
    assert main(["run", "national_representation", "--tables", sf0001, "--out", out, "--format", "csv"]) == 0
    back = spark.read.csv(out, header=True)
    assert back.count() == 24 and back.columns == ["sex_race", "DataSet", "n", "graph_name"]


def test_reports_a_chosen_county_and_ages_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="caseshare-cli-")
    cases = (case_rows(36047, "WA_MALE", 3, age="65+ years") + case_rows(36047, "NA_FEMALE", 1, age="65+ years")
             + case_rows(36047, "NA_FEMALE", 5) + case_rows(36001, "WA_MALE", 2, age="65+ years"))
    census = (census_rows("36", "047", "New York", 'Kings "K" County', {"WA_MALE": 10, "NA_FEMALE": 30}, agegrp=14)
              + census_rows("36", "047", "New York", 'Kings "K" County', {"WA_MALE": 99}, agegrp=13)
              + census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 7}, agegrp=14))
    for name, rows, schema in (("cases", cases, CASE_SCHEMA), ("census", census, CENSUS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.csv(f"{folder}/{name}", header=True, escape='"')
    assert main(["county-report", "--cases", f"{folder}/cases", "--census", f"{folder}/census", "--state", "NY",
                 "--state-name", "New York", "--county", 'Kings "K" County', "--ages", "65+ years",
                 "--out", f"{folder}/out"]) == 0
    got = {r.sex_race: r for r in spark.read.parquet(f"{folder}/out").collect()}
    assert len(got) == 12 and {r.FIPS for r in got.values()} == {36047}
    assert (got["WA_MALE"].observed_count, got["WA_MALE"].census_share, got["WA_MALE"].gap) == (3, 0.25, 0.5)
    assert (got["NA_FEMALE"].observed_count, got["NA_FEMALE"].observed_share) == (1, 0.25)
