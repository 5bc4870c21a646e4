"""Monthly national representation on hand-built rows, checked against counts by hand.

All counties, residents and cases are made up for the test.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.plans.trend import monthly_national_representation
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows

MONTHLY_SCHEMA = "case_month string, " + CASE_SCHEMA


def _with_month(rows, month):
    return [(month, *row) for row in rows]


@pytest.fixture(scope="module")
def result(spark):
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 300, "BA_FEMALE": 100})
        + census_rows("06", "001", "California", "Alameda County", {"WA_MALE": 100, "AA_FEMALE": 500})
        # Rows outside 2019 or below age 15 must not count.
        + census_rows("06", "001", "California", "Alameda County", {"WA_MALE": 999}, year=11)
        + census_rows("06", "001", "California", "Alameda County", {"WA_MALE": 999}, agegrp=3),
        CENSUS_SCHEMA)
    rows = (_with_month(case_rows(36001, "WA_MALE", 3), "2020-03")
            + _with_month(case_rows(6001, "AA_FEMALE", 1), "2020-03")
            + _with_month(case_rows(None, "BA_FEMALE", 2), "2021-01")
            # A case without a month, a minor and an unknown sex.
            + _with_month(case_rows(36001, "WA_MALE", 1), None)
            + _with_month(case_rows(36001, "WA_MALE", 4, age="0 - 17 years"), "2020-03")
            + [("2020-03", "NY", 36, 36001, "18 to 49 years", "Unknown", "White", None)])
    cases = spark.createDataFrame(rows, MONTHLY_SCHEMA)
    return {(r.case_month, r.sex_race): r for r in monthly_national_representation(cases, census).collect()}


def test_every_month_has_all_groups(result):
    months = {m for m, _ in result}
    assert months == {"2020-03", "2021-01", None}
    assert len(result) == 3 * len(GROUPS)


def test_counts_shares_and_census(result):
    march = result[("2020-03", "WA_MALE")]
    assert (march.observed_count, march.observed_total) == (3, 4)
    assert march.observed_share == pytest.approx(0.75)
    assert march.census_share == pytest.approx(400 / 1000)
    assert march.gap == pytest.approx(0.75 - 0.4)
    assert result[("2020-03", "AA_FEMALE")].census_share == pytest.approx(0.5)
    assert result[("2021-01", "BA_FEMALE")].observed_share == pytest.approx(1.0)
    assert result[("2021-01", "WA_MALE")].observed_count == 0
    assert result[(None, "WA_MALE")].observed_total == 1
    assert result[("2020-03", "IA_MALE")].census_share == 0.0


def test_months_add_up_to_the_nation(spark, result):
    by_group = {}
    for (_, g), r in result.items():
        by_group[g] = by_group.get(g, 0) + r.observed_count
    assert by_group["WA_MALE"] == 4 and by_group["BA_FEMALE"] == 2 and by_group["AA_FEMALE"] == 1
    for month in ("2020-03", "2021-01", None):
        shares = [result[(month, g)].observed_share for g in GROUPS]
        assert sum(shares) == pytest.approx(1.0)


def test_census_is_attached_without_a_join(spark, sf0001):
    from caseshare import jobs
    df = jobs.monthly_national_representation(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("Subquery")[0] and "CartesianProduct" not in plan
    assert df.where(F.col("case_month").isNotNull()).count() > 0


def _homogeneity_rows():
    counts = {("2020-03", "WA_MALE"): 10, ("2020-03", "BA_MALE"): 20, ("2020-03", "AA_MALE"): 30,
              ("2020-04", "WA_MALE"): 20, ("2020-04", "BA_MALE"): 20, ("2020-04", "AA_MALE"): 20}
    rows = []
    for (month, group), n in counts.items():
        rows += _with_month(case_rows(36001, group, n), month)
    return counts, rows


def test_homogeneity_matches_the_table_by_hand(spark):
    import math

    from caseshare.plans.trend import monthly_homogeneity
    counts, rows = _homogeneity_rows()
    # A case without a month belongs to no period; a minor is not eligible.
    rows += _with_month(case_rows(36001, "WA_MALE", 7), None)
    rows += _with_month(case_rows(36001, "AA_MALE", 5, age="0 - 17 years"), "2020-04")
    (got,) = monthly_homogeneity(spark.createDataFrame(rows, MONTHLY_SCHEMA)).collect()
    n = sum(counts.values())
    row_tot = {m: sum(v for (mm, _), v in counts.items() if mm == m) for m, _ in counts}
    col_tot = {g: sum(v for (_, gg), v in counts.items() if gg == g) for _, g in counts}
    stat = sum((o - row_tot[m] * col_tot[g] / n) ** 2 / (row_tot[m] * col_tot[g] / n)
               for (m, g), o in counts.items())
    assert (got.periods, got.groups, got.observed_total, got.dof, got.status) == (2, 3, n, 2, "ok")
    assert got.statistic == pytest.approx(stat, rel=1e-12)
    # With two degrees of freedom the chi-square upper tail is exp(-x / 2).
    assert got.p_value == pytest.approx(math.exp(-stat / 2), rel=1e-12)
    assert got.cramers_v == pytest.approx(math.sqrt(stat / n), rel=1e-12)


def test_homogeneity_of_a_single_month_is_not_testable(spark):
    from caseshare.plans.trend import monthly_homogeneity
    rows = _with_month(case_rows(36001, "WA_MALE", 3) + case_rows(36001, "BA_MALE", 2), "2020-03")
    (got,) = monthly_homogeneity(spark.createDataFrame(rows, MONTHLY_SCHEMA)).collect()
    assert got.status == "single_level"
    assert got.statistic is None and got.p_value is None and got.dof is None


def test_state_homogeneity_covers_every_census_state(spark):
    import math

    from caseshare.plans.trend import state_monthly_homogeneity
    counts, rows = _homogeneity_rows()
    # Alameda County: a single month; Albany's state also gets rows without a county key,
    # and a county key in a state the census lacks.
    rows += _with_month(case_rows(6001, "WA_MALE", 4) + case_rows(6001, "BA_MALE", 2), "2020-05")
    rows += _with_month(case_rows(None, "WA_MALE", 9), "2020-05")
    rows += _with_month(case_rows(99001, "WA_MALE", 3) + case_rows(99001, "BA_MALE", 3), "2020-05")
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 1})
        + census_rows("06", "001", "California", "Alameda County", {"WA_MALE": 1})
        + census_rows("02", "013", "Alaska", "Aleutians East Borough", {"WA_MALE": 1}),
        CENSUS_SCHEMA)
    got = {r.STNAME: r for r in state_monthly_homogeneity(spark.createDataFrame(rows, MONTHLY_SCHEMA),
                                                          census).collect()}
    assert set(got) == {"New York", "California", "Alaska"}
    ny = got["New York"]
    n = sum(counts.values())
    assert (ny.STATE, ny.periods, ny.groups, ny.observed_total, ny.dof, ny.status) == (36, 2, 3, n, 2, "ok")
    assert ny.p_value == pytest.approx(math.exp(-ny.statistic / 2), rel=1e-12)
    ca = got["California"]
    assert (ca.periods, ca.groups, ca.observed_total, ca.status) == (1, 2, 6, "single_level")
    assert ca.statistic is None and ca.p_value is None
    ak = got["Alaska"]
    assert (ak.periods, ak.groups, ak.observed_total, ak.status) == (0, 0, 0, "single_level")


def test_state_monthly_shares_use_each_state_census(spark):
    from caseshare.plans.trend import state_monthly_representation
    census = spark.createDataFrame(
        census_rows("36", "001", "New York", "Albany County", {"WA_MALE": 300, "BA_FEMALE": 100})
        + census_rows("36", "003", "New York", "Allegany County", {"WA_MALE": 100})
        + census_rows("06", "001", "California", "Alameda County", {"AA_FEMALE": 500}),
        CENSUS_SCHEMA)
    rows = (_with_month(case_rows(36001, "WA_MALE", 3) + case_rows(36003, "BA_FEMALE", 1), "2020-03")
            + _with_month(case_rows(6001, "AA_FEMALE", 2), None)
            # No county key, and a county in a state the census lacks: both left out.
            + _with_month(case_rows(None, "WA_MALE", 5), "2020-03")
            + _with_month(case_rows(99001, "WA_MALE", 5), "2020-03"))
    got = {(r.STNAME, r.case_month, r.sex_race): r
           for r in state_monthly_representation(spark.createDataFrame(rows, MONTHLY_SCHEMA), census).collect()}
    assert {(s, m) for s, m, _ in got} == {("New York", "2020-03"), ("California", None)}
    assert len(got) == 2 * len(GROUPS)
    ny = got[("New York", "2020-03", "WA_MALE")]
    assert (ny.STATE, ny.observed_count, ny.observed_total) == (36, 3, 4)
    assert ny.census_share == pytest.approx(400 / 500)
    assert ny.gap == pytest.approx(0.75 - 0.8)
    ca = got[("California", None, "AA_FEMALE")]
    assert (ca.observed_count, ca.observed_share, ca.census_share) == (2, 1.0, 1.0)


def _pearson_by_hand(counts):
    """Independence statistic and dof of a {(month, group): n} table, Yates-corrected for 2 x 2."""
    months = sorted({m for m, _ in counts})
    groups = sorted({g for _, g in counts})
    n = sum(counts.values())
    rows = {m: sum(v for (mm, _), v in counts.items() if mm == m) for m in months}
    cols = {g: sum(v for (_, gg), v in counts.items() if gg == g) for g in groups}
    if len(months) < 2 or len(groups) < 2:
        return None, None
    if len(months) == 2 and len(groups) == 2:
        a, b = counts.get((months[0], groups[0]), 0), counts.get((months[0], groups[1]), 0)
        c, d = counts.get((months[1], groups[0]), 0), counts.get((months[1], groups[1]), 0)
        stat = n * max(abs(a * d - b * c) - n / 2, 0) ** 2 / (
            rows[months[0]] * rows[months[1]] * cols[groups[0]] * cols[groups[1]])
        return stat, 1
    stat = sum((counts.get((m, g), 0) - rows[m] * cols[g] / n) ** 2 / (rows[m] * cols[g] / n)
               for m in months for g in groups)
    return stat, (len(months) - 1) * (len(groups) - 1)


tables = st.dictionaries(
    st.tuples(st.sampled_from(["2020-01", "2020-02", "2020-03", "2021-07"]), st.sampled_from(list(GROUPS[:5]))),
    st.integers(min_value=1, max_value=9), min_size=1, max_size=14)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=tables)
def test_homogeneity_matches_a_direct_computation(spark, counts):
    from caseshare.plans.trend import monthly_homogeneity
    from tests.test_chisq import closed_form
    rows = []
    for (month, group), n in counts.items():
        rows += _with_month(case_rows(36001, group, n), month)
    (got,) = monthly_homogeneity(spark.createDataFrame(rows, MONTHLY_SCHEMA)).collect()
    stat, dof = _pearson_by_hand(counts)
    assert got.observed_total == sum(counts.values())
    if stat is None:
        assert got.status == "single_level" and got.statistic is None
        return
    assert got.status == "ok" and got.dof == dof
    assert got.statistic == pytest.approx(stat, rel=1e-9, abs=1e-12)
    assert got.p_value == pytest.approx(min(1.0, closed_form(stat, dof)) if stat > 0 else 1.0, rel=1e-9, abs=1e-12)


def test_homogeneity_of_two_months_and_two_groups_uses_yates(spark):
    import math

    from caseshare.plans.trend import monthly_homogeneity
    counts = {("2020-03", "WA_MALE"): 12, ("2020-03", "BA_MALE"): 5, ("2020-04", "WA_MALE"): 4, ("2020-04", "BA_MALE"): 9}
    rows = []
    for (month, group), n in counts.items():
        rows += _with_month(case_rows(36001, group, n), month)
    (got,) = monthly_homogeneity(spark.createDataFrame(rows, MONTHLY_SCHEMA)).collect()
    # Yates: n (|ad - bc| - n/2)^2 / (r1 r2 c1 c2) with a, b = 12, 5 and c, d = 4, 9.
    stat = 30 * (abs(12 * 9 - 5 * 4) - 15) ** 2 / (17 * 13 * 16 * 14)
    assert (got.periods, got.groups, got.dof, got.status) == (2, 2, 1, "ok")
    assert got.statistic == pytest.approx(stat, rel=1e-12)
    # With one degree of freedom the upper tail is erfc(sqrt(x / 2)).
    assert got.p_value == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-10)
