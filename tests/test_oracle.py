"""Every query that has reference SQL returns what the SQL returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from caseshare import jobs
from tests.oracle import assert_same, sql_files

SQL = sql_files()

# Relative tolerance for floats computed along different paths: p-values (the SQL sums a
# power series or runs the continued fraction in a recursive query) and correlations.
TOLERANT = {"county_fit_test": 1e-11, "state_fit_test": 1e-11, "county_fit_with_covariates": 1e-11,
            "county_independence_test_as_written": 1e-11, "disparity_correlations": 1e-9,
            "county_disparity_profile": 1e-9, "monthly_homogeneity_test": 1e-11,
            "state_monthly_homogeneity_test": 1e-11,
            "county_fit_test_fdr": 1e-11, "representation_as_published": 1e-9, "expected_late_cases": 1e-9,
            "steadied_county_ratios": 1e-9, "gap_decomposition": 1e-9}


@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, n)))
def test_query_matches_reference_sql(spark, sf001, name):
    with open(SQL[name]) as f:
        sql = f.read()
    rel = TOLERANT.get(name)
    assert_same(getattr(jobs, name)(spark, sf001), sql, sf001, rel=rel)


@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, n)))
def test_odd_tables_match_reference_sql(spark, odd, name):
    """The same on a small copy of the tables with nulls, repeated rows and repeated keys."""
    with open(SQL[name]) as f:
        sql = f.read()
    rel = TOLERANT.get(name)
    assert_same(getattr(jobs, name)(spark, odd), sql, odd, rel=rel)
