"""Poisson regression, periods of steady mix, and the feed without copies. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from caseshare.operators.regression import poisson_regression
from caseshare.plans.mix_periods import best_periods

SCHEMA = "y double, exposure double, a double, b double"


def test_poisson_regression_solves_the_likelihood_equations(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 2, 300), rng.normal(20, 5, 300)])
    exposure = rng.integers(10, 9_000, 300)
    y = rng.poisson(exposure * np.exp(-3 + 0.7 * x[:, 0] - 0.05 * x[:, 1]))
    rows = [tuple(map(float, r)) for r in np.column_stack([y, exposure, x])] + [(None, 1.0, 1.0, 1.0)]
    beta, errors = poisson_regression(spark.createDataFrame(rows, SCHEMA), "y", "exposure", ["a", "b"])
    design = np.column_stack([np.ones(300), x])
    mean = exposure * np.exp(design @ beta)
    assert design.T @ (y - mean) == pytest.approx(np.zeros(3), abs=1e-4)
    inverse = np.linalg.inv((design * mean[:, None]).T @ design) * ((y - mean) ** 2 / mean).sum() / 297
    assert errors == pytest.approx(np.sqrt(np.diag(inverse)), rel=1e-6)
    assert beta == pytest.approx([-3, 0.7, -0.05], abs=0.1)


@pytest.mark.parametrize("rows", [
    [], [(0.0, 5.0, float(i % 2), float(i)) for i in range(9)],
    [(3.0, 5.0, float(i), 2.0 * i + 1) for i in range(9)],
    [(float(i % 2) * 4, 5.0, float(i % 2), float(i % 3)) for i in range(9)],
    [(1.0, 5.0, 1.0, 0.0), (2.0, 5.0, 0.0, 1.0), (2.0, 7.0, 1.0, 1.0)]],
    ids=["empty", "no cases", "collinear", "one group without cases", "no spare row"])
def test_poisson_regression_without_a_unique_finite_maximum(spark, rows):
    assert poisson_regression(spark.createDataFrame(rows, SCHEMA), "y", "exposure", ["a", "b"]) is None


def cost_of(counts, starts, cut_cost):
    total = cut_cost * (len(starts) - 1)
    for start, stop in zip(starts, [*starts[1:], len(counts)]):
        sums = [sum(column) for column in zip(*counts[start:stop])]
        total -= sum(n * math.log(n / sum(sums)) for n in sums if n)
    return total


def test_periods_are_the_cheapest_of_all_ways_to_cut():
    rng = random.Random(2)
    for _ in range(30):
        mixes = [rng.choices(range(1, 9), k=3) for _ in range(2)]
        counts = [[rng.randint(0, 9 * m) for m in mixes[i > 4]] for i in range(9)]
        counts = [c if sum(c) else [1, 0, 0] for c in counts]
        ways = [[0, *cuts] for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
        best = min(cost_of(counts, way, 8.0) for way in ways)
        assert cost_of(counts, best_periods(np.array(counts, float), 8.0), 8.0) == pytest.approx(best)


def test_planted_changes_are_found_and_steady_months_stay_whole():
    steady, changed = [60, 30, 10], [10, 30, 60]
    assert best_periods(np.array([steady] * 12, float), 6 * math.log(1200)) == [0]
    assert best_periods(np.array([steady] * 5 + [changed] * 4 + [steady] * 3, float), 6 * math.log(1200)) == [0, 5, 9]
