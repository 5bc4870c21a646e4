"""The gap summary against a brute-force computation from the comparison table."""

from __future__ import annotations

import pytest

from caseshare import jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_gap_summary_matches_brute_force(spark, data_root, tables):
    import os
    base = os.path.join(data_root, tables)
    summary = {r.FIPS: r for r in jobs.county_gap_summary(spark, base).collect()}
    rows = jobs.comparison_table(spark, base).collect()
    by_county: dict[int, list] = {}
    for r in rows:
        by_county.setdefault(r.FIPS, []).append(r)
    assert set(summary) == set(by_county)
    for fips, cells in by_county.items():
        s = summary[fips]
        gaps = [c.gap for c in cells if c.gap is not None]
        if not gaps:
            assert s.dissimilarity is None and s.most_over_group is None
            continue
        assert s.most_over_gap == pytest.approx(max(gaps))
        assert s.most_under_gap == pytest.approx(min(gaps))
        assert s.dissimilarity == pytest.approx(sum(abs(g) for g in gaps) / 2)
        over = {c.sex_race for c in cells if c.gap is not None and c.gap == max(gaps)}
        assert s.most_over_group in over
    ranked = sorted(summary.values(), key=lambda r: r.disparity_rank)
    assert [r.disparity_rank for r in ranked] == list(range(1, len(ranked) + 1))
    values = [r.dissimilarity for r in ranked if r.dissimilarity is not None]
    assert values == sorted(values, reverse=True)
    assert all(r.dissimilarity is None for r in ranked[len(values):])
