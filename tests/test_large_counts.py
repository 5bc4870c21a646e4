"""Statistics and plans that must hold at counts and table sizes no test table has.

The counts and rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal, getcontext

import pytest

from caseshare import jobs
from caseshare.functions.chisq import chi_square_upper_tail
from caseshare.operators.stats import independence_of_counts
from caseshare.plans.compare import comparison_wide
from caseshare.sources.cases import write_typed_cases
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows


def _exact_tail(statistic: float, dof: int) -> float:
    """P(X >= statistic) for an even number of degrees of freedom, as a Poisson sum."""
    getcontext().prec = 40
    z = Decimal(statistic) / 2
    term = total = Decimal(1)
    for k in range(1, dof // 2):
        term *= z / k
        total += term
    return float(total * (-z).exp())


@pytest.mark.parametrize("dof", [2, 58, 60, 62, 1000, 20_000, 400_000])
def test_tail_on_both_sides_of_the_mean(spark, dof):
    spread = (2 * dof) ** 0.5
    stats = [max(dof + k * spread, 0.1) for k in (-3, -0.5, 0, 0.01, 1, 4)]
    df = spark.createDataFrame([(s, dof) for s in stats], "s double, d int")
    got = [r.p for r in df.select(chi_square_upper_tail("s", "d").alias("p")).collect()]
    assert got == pytest.approx([_exact_tail(s, dof) for s in stats], rel=1e-9)


def test_independence_of_very_large_counts(spark):
    big = 100_000_000_000
    rows = [("a", "x", 2 * big), ("a", "y", big), ("b", "x", big), ("b", "y", big), ("c", "x", big), ("c", "y", big)]
    got = independence_of_counts(spark.createDataFrame(rows, "g string, h string, n bigint"), [], "g", "h", "n").first()
    # Expected cells: margins 3, 2, 2 by 4, 3 of 7.
    want = sum((o - r * c / 7) ** 2 / (r * c / 7) for o, r, c in
               ((2, 3, 4), (1, 3, 3), (1, 2, 4), (1, 2, 3), (1, 2, 4), (1, 2, 3))) * big
    assert got.statistic == pytest.approx(want, rel=1e-9) and got.dof == 2


def test_legacy_keys_of_small_states_match_no_case(spark):
    census = census_rows("01", "001", "A", "Small", {"WA_MALE": 5}) + census_rows("10", "001", "B", "Large", {"WA_MALE": 5})
    cases = spark.createDataFrame(case_rows(10001, "WA_MALE", 3) + case_rows(1001, "WA_MALE", 2), CASE_SCHEMA)
    wide = comparison_wide(cases, spark.createDataFrame(census, CENSUS_SCHEMA), "county", as_written=True)
    assert {(r.CTYNAME, r.FIPS): r.observed_total for r in wide.collect()} == {("Small", 10001): 0, ("Large", 10001): 3}


def test_ingest_writes_one_file_per_task(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="caseshare-ingest-"), "cases")
    rows = spark.range(1600).selectExpr("concat('2020-', lpad(id % 12 + 1, 2, '0')) AS case_month").repartition(16)
    write_typed_cases(rows, path)
    assert 1 <= sum(name.endswith(".parquet") for name in os.listdir(path)) <= 16
    assert spark.read.parquet(path).count() == 1600


@pytest.mark.parametrize("name", ["county_disparity_profile", "disparity_correlations"])
def test_disparity_needs_no_ranking(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("county_fips_code") > 0
    assert "LogicalRDD" not in plan
