"""Least squares from sums over the rows equals a direct solution. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from caseshare import jobs
from caseshare.operators.regression import least_squares


def by_hand(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    design = np.column_stack([np.ones(len(y)), x])
    coefficient = np.linalg.lstsq(design, y, rcond=None)[0]
    variance = ((y - design @ coefficient) ** 2).sum() / (len(y) - design.shape[1])
    return coefficient, np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))


def rows_of(df):
    return {r.term: r for r in df.collect()}


def test_matches_a_direct_solution_and_skips_rows_with_nulls(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(50_000, 9_000, 40), rng.uniform(0, 1, 40)])
    y = 0.2 - 3e-6 * x[:, 0] + 0.4 * x[:, 1] + rng.normal(0, 0.01, 40)
    rows = [(*map(float, a), float(b)) for a, b in zip(x, y)] + [(None, 1.0, 9.0), (1.0, 1.0, None)]
    got = rows_of(least_squares(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]))
    coefficient, error = by_hand(x, y)
    assert {r.rows for r in got.values()} == {40}
    assert [got[t].coefficient for t in ("intercept", "a", "b")] == pytest.approx(list(coefficient), rel=1e-9)
    assert [got[t].std_error for t in ("intercept", "a", "b")] == pytest.approx(list(error), rel=1e-8)


@pytest.mark.parametrize("rows", [
    [], [(1.0, 2.0, 3.0)] * 9, [(float(i), 3.0 * i + 1, float(i * i)) for i in range(9)],
    [(1.0, 5.0, 1.0), (2.0, 3.0, 2.0), (3.0, 9.0, 2.5)]],
    ids=["empty", "constant", "collinear", "no spare row"])
def test_no_unique_solution_gives_nulls(spark, rows):
    got = rows_of(least_squares(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]))
    assert len(got) == 3
    assert all((r.rows, r.coefficient, r.std_error) == (len(rows), None, None) for r in got.values())


def test_counties_regressed_on_local_conditions(spark, sf001):
    """The whole query against the county tables joined and solved directly."""
    shares = {}
    for r in jobs.comparison_table(spark, sf001).where("sex_race LIKE 'WA%'").collect():
        shares.setdefault(r.FIPS, []).append(-r.gap if r.gap is not None else np.nan)
    terms = ["est_poverty_pct", "unemployment_rate_2020", "median_household_income_2019", "bachelors_share"]
    profile = {r.FIPS: [r[t] for t in terms] for r in jobs.county_covariate_profile(spark, sf001).collect()}
    used = [(profile[f], sum(g)) for f, g in shares.items() if None not in profile[f] and not np.isnan(sum(g))]
    coefficient, error = by_hand(np.array([x for x, _ in used], float), np.array([y for _, y in used]))
    got = rows_of(jobs.disparity_regression(spark, sf001))
    assert got["intercept"].counties == len(used) > 50
    assert [got[t].coefficient for t in ["intercept", *terms]] == pytest.approx(list(coefficient), rel=1e-7)
    assert [got[t].std_error for t in ["intercept", *terms]] == pytest.approx(list(error), rel=1e-7)
