"""False-discovery-rate adjustment against a direct computation on made-up p-values."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseshare import jobs
from caseshare.operators.ranking import false_discovery_rate


def benjamini_hochberg(pairs):
    """Adjusted p-values by the textbook procedure: sort, scale by m / rank, running minimum."""
    tested = sorted((p, k) for k, p in pairs if p is not None)
    m = len(tested)
    q, run = {}, float("inf")
    for i in range(m - 1, -1, -1):
        run = min(run, m * tested[i][0] / (i + 1))
        q[tested[i][1]] = min(1.0, run)
    q.update({k: None for k, p in pairs if p is None})
    return q


@pytest.mark.parametrize("block_rows", [1, 7, 64, 1 << 16])
def test_matches_the_textbook_procedure(spark, block_rows):
    rng = random.Random(11)
    pairs = [(i, rng.random() ** 3 if i % 9 else None) for i in range(300)]
    pairs += [(300 + i, 0.25) for i in range(6)] + [(400, 0.0), (401, 1.0)]
    df = spark.createDataFrame(pairs, "k int, p double")
    got = {r.k: r.q_value for r in false_discovery_rate(df, "p", ["k"], block_rows=block_rows).collect()}
    want = benjamini_hochberg(pairs)
    assert got.keys() == want.keys()
    for k, q in want.items():
        assert (got[k] is None) == (q is None), k
        if q is not None:
            assert got[k] == pytest.approx(q, rel=1e-12, abs=1e-15), k


def test_ties_share_one_value_and_q_is_monotone(spark):
    df = spark.createDataFrame([(1, 0.01), (2, 0.04), (3, 0.04), (4, 0.04), (5, 0.5), (6, None)], "k int, p double")
    got = {r.k: r.q_value for r in false_discovery_rate(df, "p", ["k"], block_rows=2).collect()}
    assert got[2] == got[3] == got[4] == pytest.approx(0.04 * 5 / 4)
    assert got[1] == pytest.approx(0.05)
    assert got[5] == pytest.approx(0.5)
    assert got[6] is None


def test_county_q_values_are_at_least_the_p_values(spark, sf001):
    rows = jobs.county_fit_test_fdr(spark, sf001).collect()
    tested = [r for r in rows if r.p_value is not None]
    assert tested and all(r.q_value >= r.p_value - 1e-15 for r in tested)
    assert all(r.q_value is None for r in rows if r.p_value is None)
    assert {r.FIPS for r in rows} == {r.FIPS for r in jobs.county_fit_test(spark, sf001).collect()}


p_values = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 0.01, 0.05, 0.5, 1.0]),
                              st.floats(min_value=0.0, max_value=1.0, allow_nan=False)),
                    min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=p_values, block_rows=st.sampled_from([1, 3, 16]))
def test_any_p_values_match_the_textbook_procedure(spark, values, block_rows):
    pairs = list(enumerate(values))
    df = spark.createDataFrame(pairs, "k int, p double")
    got = {r.k: r.q_value for r in false_discovery_rate(df, "p", ["k"], block_rows=block_rows).collect()}
    want = benjamini_hochberg(pairs)
    assert got.keys() == want.keys()
    for k, q in want.items():
        assert (got[k] is None) == (q is None)
        if q is not None:
            assert got[k] == pytest.approx(q, rel=1e-12, abs=1e-15)
