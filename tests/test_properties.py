"""Properties of the comparison on generated line lists (made-up rows)."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseshare.domains import GROUPS
from caseshare.plans import compare, gaps
from tests.helpers import CASE_SCHEMA, CENSUS_SCHEMA, case_rows, census_rows

SEXES = ["Male", "Female", "Other", "Missing", None]
RACES = ["White", "Black", "Asian", "Multiple/Other", "American Indian/Alaska Native",
         "Native Hawaiian/Other Pacific Islander", "Unknown", "Unlisted", None]
AGES = ["18 to 49 years", "0 - 17 years", "Missing", None]

case_strategy = st.lists(st.tuples(st.sampled_from([36001, 36003, 36005, None, 99999]),
                                   st.sampled_from(SEXES), st.sampled_from(RACES), st.sampled_from(AGES)),
                         min_size=0, max_size=60)


def _census(spark):
    rows = []
    for county, name in (("001", "A County"), ("003", "B County"), ("005", "C County")):
        rows += census_rows("36", county, "New York", name, {g: 5 + i for i, g in enumerate(GROUPS)})
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case_strategy)
def test_shares_sum_to_one_and_gaps_to_zero(spark, generated):
    cases = spark.createDataFrame([("NY", 36, f, a, s, r, None) for f, s, r, a in generated], CASE_SCHEMA)
    census = _census(spark)
    long = compare.comparison(cases, census, "county").collect()
    assert len(long) == 36
    by_county: dict[int, list] = {}
    for r in long:
        by_county.setdefault(r.FIPS, []).append(r)
    for rows in by_county.values():
        total = sum(r.observed_count for r in rows)
        if total:
            assert sum(r.observed_share for r in rows) == pytest.approx(1.0)
            assert sum(r.gap for r in rows) == pytest.approx(0.0, abs=1e-12)
        else:
            assert all(r.observed_share is None for r in rows)
    wide = gaps.gap_wide(cases, census)
    unpivoted = sorted((r.FIPS, r.Group, r.Diff) for r in wide.unpivot(
        "FIPS", [c for c in wide.columns if c.startswith("DIFF_")], "Group", "Diff").collect())
    direct = sorted((r.FIPS, r.Group, r.Diff) for r in gaps.gap_long(cases, census).collect())
    assert unpivoted == direct
    again = compare.comparison(cases.repartition(5), census.repartition(3), "county").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, long))
