"""Column families and reading delivered CSV files."""

from __future__ import annotations

import os
import tempfile

from caseshare.operators.reshape import select_family
from caseshare.sources.delimited import read_delimited


def test_select_family(spark):
    df = spark.createDataFrame([(1, "x", 0.1, 0.2, 3)], "FIPS int, CTYNAME string, PCT_A double, PCT_B double, N int")
    assert select_family(df, ["FIPS"], "PCT_").columns == ["FIPS", "PCT_A", "PCT_B"]


def test_delivered_csv_with_bom_crlf_and_case_twin_headers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="caseshare-csv-"), "education.csv")
    # A made-up education extract: byte-order mark, CRLF line ends, no final newline, and
    # two headers that differ only by case (a count and a percentage).
    text = ("﻿FIPS_Code,state,Area_name,Somecoll1980,SomeColl1980\r\n"
            '36001,NY,Albany County,"1,193",12.5\r\n'
            "36003,NY,Allegany County,804,")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_delimited(spark, path,
                        [("fips", "bigint"), ("state", "string"), ("area_name", "string"),
                         ("some_college_1980", "string"), ("pct_some_college_1980", "double")],
                        names=["fips", "state", "area_name", "some_college_1980", "pct_some_college_1980"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(36001, "NY", "Albany County", "1,193", 12.5), (36003, "NY", "Allegany County", "804", None)]
