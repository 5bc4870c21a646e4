"""Hiding small counts so that nobody can work them out. All counts are made up for the tests."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from caseshare import jobs
from caseshare.domains import GROUPS
from caseshare.plans import publishable
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows

MOST = 5    # the largest count of the small tables
# Every table of two counties by three groups with counts up to one more than that, and its sums.
TABLES = np.array([publishable.with_sums(np.reshape(c, (2, 3))).ravel()
                   for c in itertools.product(range(MOST + 2), repeat=6)])


def settled(counts: np.ndarray, hidden: np.ndarray) -> bool:
    """Whether some hidden cell has one value in all tables that agree with the cells shown."""
    fitting = TABLES[(TABLES[:, ~hidden] == counts[~hidden]).all(axis=1)]
    return bool((fitting[:, hidden].min(axis=0) == fitting[:, hidden].max(axis=0)).any())


@pytest.mark.parametrize("seed", range(60))
def test_small_tables_against_all_tables_that_could_be_meant(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(0, MOST + 1, (2, 3)) * (rng.random((2, 3)) < rng.choice([0.4, 0.7, 1.0]))
    table = publishable.with_sums(shape)
    hidden, counts = publishable.cells_to_hide(table, small=2).ravel(), table.ravel()
    small = (counts > 0) & (counts <= 2)
    assert hidden[small].all() and (small.any() or not hidden.any())
    assert not settled(counts, hidden)
    for cell in np.flatnonzero(hidden & ~small):
        fewer = hidden.copy()
        fewer[cell] = False
        assert settled(counts, fewer)


def test_a_large_state_takes_seconds():
    rng = np.random.default_rng(1)
    counts = publishable.with_sums((rng.pareto(0.6, (254, 12)) * 2).astype(int).clip(0, 10**6))
    start = time.monotonic()
    hidden = publishable.cells_to_hide(counts)
    assert time.monotonic() - start < 60
    assert hidden[(counts > 0) & (counts < 5)].all() and not hidden.all()


def test_states_are_kept_apart_and_sums_are_right(spark):
    census = [r for state, county in (("01", "001"), ("01", "003"), ("02", "001"))
              for r in census_rows(state, county, "State " + state, "County", {"WA_MALE": 5})]
    cases = (case_rows(1001, "WA_MALE", 9) + case_rows(1003, "WA_MALE", 7) + case_rows(1003, "BA_FEMALE", 2)
             + case_rows(2001, "AA_MALE", 6) + case_rows(None, "AA_MALE", 3) + case_rows(1999, "AA_MALE", 3))
    got = {(r.FIPS, r.sex_race): r["count"] for r in publishable.publishable_case_counts(
        spark.createDataFrame(cases, CASE_SCHEMA), spark.createDataFrame(census, CENSUS_SCHEMA)).collect()}
    assert len(got) == 5 * 13
    assert {k: n for k, n in got.items() if k[0] in (2000, 2001) and n} == {
        (f, g): 6 for f in (2000, 2001) for g in ("AA_MALE", "ALL")}
    assert got[1003, "BA_FEMALE"] is None and got[1000, "BA_FEMALE"] is None
    true = {(1001, "WA_MALE"): 9, (1001, "ALL"): 9, (1003, "WA_MALE"): 7, (1003, "ALL"): 9, (1000, "WA_MALE"): 16,
            (1000, "ALL"): 18}
    assert all(n in (None, true.get(k, 0)) for k, n in got.items() if k[0] < 2000)


def test_all_given_tables(spark, sf001, odd):
    for base in (sf001, odd):
        rows = jobs.publishable_case_counts(spark, base).collect()
        assert len({(r.FIPS, r.sex_race) for r in rows}) == len(rows) > 0 == len(rows) % (len(GROUPS) + 1)
        assert not any(r["count"] in range(1, 5) for r in rows)
        assert any(r["count"] is None for r in rows) and any(r["count"] for r in rows)
