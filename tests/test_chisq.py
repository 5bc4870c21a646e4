"""The chi-square upper tail against closed forms and textbook values."""

from __future__ import annotations

import math

import pytest

from caseshare.functions.chisq import chi_square_upper_tail


def closed_form(x: float, k: int) -> float:
    """Exact upper tail for even dof (Poisson sum) and odd dof (erfc plus a finite sum)."""
    z = x / 2.0
    if k % 2 == 0:
        return math.exp(-z) * sum(z ** i / math.factorial(i) for i in range(k // 2))
    p = math.erfc(math.sqrt(z))
    for j in range((k - 1) // 2):
        a = 0.5 + j
        p += math.exp(-z + (a) * math.log(z) - math.lgamma(a + 1)) if z > 0 else 0.0
    return p


CASES = [(x, k) for k in (1, 2, 3, 5, 8, 11, 20, 41, 121) for x in (0.01, 0.5, 1.0, 3.84, 10.0, 24.58, 60.0, 132.0, 400.0)]


def test_matches_closed_form(spark):
    df = spark.createDataFrame(CASES, "x double, k int")
    got = df.select("x", "k", chi_square_upper_tail("x", "k").alias("p")).collect()
    for r in got:
        want = closed_form(r.x, r.k)
        assert r.p == pytest.approx(want, rel=1e-9, abs=1e-15), (r.x, r.k, r.p, want)


def test_edges(spark):
    df = spark.createDataFrame([(0.0, 3), (1e6, 11), (None, 3), (3.0, None), (3.0, 0)], "x double, k int")
    p = [r.p for r in df.select(chi_square_upper_tail("x", "k").alias("p")).collect()]
    assert p[0] == 1.0 and p[1] == 0.0 and p[2] is None and p[3] is None and p[4] is None


def test_textbook_critical_values(spark):
    df = spark.createDataFrame([(3.841459, 1), (18.307038, 10), (5.991465, 2)], "x double, k int")
    p = [r.p for r in df.select(chi_square_upper_tail("x", "k").alias("p")).collect()]
    assert p == pytest.approx([0.05, 0.05, 0.05], abs=1e-6)


def closed_form_log_space(x: float, k: int) -> float:
    """The same finite sums with every term in log space, exact for any dof without overflow."""
    z = x / 2.0
    if k % 2 == 0:
        return math.fsum(math.exp(i * math.log(z) - z - math.lgamma(i + 1)) for i in range(k // 2))
    return math.erfc(math.sqrt(z)) + math.fsum(
        math.exp((j + 0.5) * math.log(z) - z - math.lgamma(j + 1.5)) for j in range((k - 1) // 2))


# Degrees of freedom as large as a table of a few hundred periods by twelve groups, with
# statistics from four standard deviations below the mean to eight above it.
LARGE_DOF_CASES = [(max(k + s * math.sqrt(2 * k), 0.5), k)
                   for k in (385, 649, 1000, 2500, 5000) for s in (-4, -1, -0.3, 0, 0.3, 1, 4, 8)]


def test_large_degrees_of_freedom(spark):
    df = spark.createDataFrame(LARGE_DOF_CASES, "x double, k int")
    rows = df.select("x", "k", chi_square_upper_tail("x", "k").alias("p")).collect()
    for r in rows:
        want = closed_form_log_space(r.x, r.k)
        assert r.p == pytest.approx(want, rel=1e-9, abs=1e-12), (r.x, r.k)
