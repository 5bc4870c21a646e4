"""Reusable operators on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.operators.aggregates import group_counts_wide, sum_measures
from caseshare.operators.filters import exclude_minors, exclude_rows, keep_known, pick_rows
from caseshare.operators.reshape import to_long


def test_keep_known_and_exclude_minors(spark):
    df = spark.createDataFrame(
        [("Male", "White", "18 to 49 years"), ("Missing", "White", "18 to 49 years"), (None, "Asian", "Missing"),
         ("Female", "Unknown", "65+ years"), ("Other", "Unlisted", "0 - 17 years"), ("Female", "Black", None)],
        "sex string, race string, age_group string")
    assert keep_known(df).count() == 3
    assert exclude_minors(df).count() == 4
    assert exclude_minors(keep_known(df)).count() == 1


def test_pick_and_exclude_with_lists_and_frames(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (3,)], "k bigint")
    assert sorted(r.k for r in pick_rows(df, "k", [1, 3]).collect()) == [1, 3]
    skip = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert sorted((r.k is None, r.k) for r in exclude_rows(df, "k", skip).collect()) == [
        (False, 1), (False, 3), (True, None)]
    assert sorted((r.k is None, r.k) for r in exclude_rows(df, "k", [2]).collect()) == [
        (False, 1), (False, 3), (True, None)]


def test_wide_counts_and_back_to_long(spark):
    cases = spark.createDataFrame([(1, "WA_MALE"), (1, "WA_MALE"), (None, "NA_FEMALE"), (1, "XX")],
                                  "county bigint, sex_race string")
    wide = group_counts_wide(cases, ["county"])
    got = {(r.county, r.sex_race): r.n for r in to_long(wide, ["county"], list(GROUPS), "sex_race", "n").collect()}
    assert len(got) == 24 and sum(got.values()) == 3
    assert got[(1, "WA_MALE")] == 2 and got[(None, "NA_FEMALE")] == 1 and got[(None, "WA_MALE")] == 0


def test_a_null_makes_a_strict_sum_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, v bigint")
    assert dict(map(tuple, sum_measures(df, ["k"], ["v"]).collect())) == {"a": None, "b": 5}
    assert dict(map(tuple, sum_measures(df, ["k"], ["v"], strict=False).collect())) == {"a": 1, "b": 5}


def test_sql_text_literals_keep_quotes_and_backslashes(spark):
    from caseshare.functions.sql import case_map, ident, literal
    df = spark.createDataFrame([("O'Brien County",), ("a\\b",), ("x",)], "name string")
    mapped = df.select(F.expr(case_map(ident("name"), {"O'Brien County": "it's", "a\\b": "c\\d"})).alias("m"))
    assert [r.m for r in mapped.collect()] == ["it's", "c\\d", None]
    assert spark.range(1).select(F.expr(literal("don't")).alias("v")).first().v == "don't"
