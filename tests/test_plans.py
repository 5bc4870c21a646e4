"""Physical plans: the line list is scanned once with pushed filters and pruned columns,
aggregated before any join, and no Python evaluation appears."""

from __future__ import annotations

import pytest

from caseshare import jobs
from caseshare.plans import gaps

PLAN_QUERIES = ["national_representation", "state_representation", "county_representation",
                "representation_gap_wide", "representation_gap", "county_fit_test", "comparison_table"]


def build(spark, base, name):
    """The lazy plan of a query; for a written table, the plan that writes it."""
    if name == "representation_gap_wide":
        return gaps.gap_wide(jobs.analysis_cases(spark, base), jobs.load_census(spark, base))
    return getattr(jobs, name)(spark, base)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_case_scan_is_pruned_and_filtered(spark, sf0001, name):
    df = build(spark, sf0001, name)
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "case_reports.parquet" in line]
    assert len(scans) == 1, plan
    scan = scans[0]
    assert "In(sex, [Female,Male])" in scan or "In(sex, [Male,Female])" in scan, scan
    assert "race" in scan and "In(race" in scan
    assert "release_ts" not in scan and "res_county" not in scan and "case_month" not in scan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["county_representation", "comparison_table"])
def test_cases_are_aggregated_before_the_census_join(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    case_scan_at = next(i for i, line in enumerate(plan.splitlines()) if "case_reports.parquet" in line)
    between = plan.splitlines()[join_at:case_scan_at]
    assert any("HashAggregate" in line for line in between), plan


STREAMING_JOBS = {"county_case_counts_stream", "national_representation_stream", "state_case_counts_upsert",
                  "case_feed_without_copies"}
# Queries whose plans may end in one partition: a grand total (one partial row per task
# reaches it), sums over one row per state, and row numbering (one row per partition reaches it).
SINGLE_PARTITION_OK = {"national_representation", "national_chart_table", "census_national_totals",
                       "profile_export", "county_gap_summary", "state_gap_summary", "monthly_national_representation",
                       "monthly_homogeneity_test", "county_fit_test_fdr", "disparity_regression",
                       "age_standardised_case_rates", "representation_as_published", "expected_late_cases",
                       "gap_decomposition"}


def _batch_jobs():
    import inspect
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != "caseshare.jobs" or name in STREAMING_JOBS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "base"]:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _batch_jobs())
def test_no_cross_products_python_or_unbounded_single_partitions(spark, sf0001, name):
    plan = plan_text(build(spark, sf0001, name))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, plan
    assert plan.count("case_reports.parquet") <= 1


@pytest.mark.parametrize("name", ["comparison_table", "national_representation", "state_representation",
                                  "geography_reconciliation", "completed_group_counts", "case_geographies",
                                  "monthly_national_representation", "monthly_homogeneity_test",
                                  "state_monthly_homogeneity_test", "state_monthly_representation"])
def test_case_rows_are_partially_aggregated_before_any_exchange(spark, sf0001, name):
    """Above the case scan, the first operator that moves data is an exchange fed by a
    partial aggregate: each task sends at most one row per key, whatever the skew."""
    lines = plan_text(build(spark, sf0001, name)).splitlines()
    scan_at = next(i for i, line in enumerate(lines) if "case_reports.parquet" in line)
    above = lines[:scan_at]
    exchange_at = max(i for i, line in enumerate(above) if "Exchange" in line)
    between = above[exchange_at + 1:]
    assert any("HashAggregate" in line and "partial_" in line for line in between), "\n".join(lines)


@pytest.mark.parametrize("name", ["cases_for_states", "cases_excluding_counties", "county_representation_for_state",
                                  "county_chart_for_county"])
def test_short_pick_lists_are_broadcast_without_moving_case_rows(spark, sf0001, name):
    """A list of states or counties joined to the line list passes Spark's broadcast size
    check, so the case rows reach the join without any exchange."""
    lines = plan_text(build(spark, sf0001, name)).splitlines()
    scan_at = next(i for i, line in enumerate(lines) if "case_reports.parquet" in line)
    join_at = max(i for i, line in enumerate(lines[:scan_at]) if "Join" in line)
    assert "BroadcastHashJoin" in lines[join_at], "\n".join(lines)
    assert not any("Exchange" in line for line in lines[join_at + 1:scan_at]), "\n".join(lines)


def test_repeated_rows_are_counted_without_moving_their_columns(spark, sf0001):
    """The exclusion report compares whole rows, but only digests of them reach a shuffle."""
    lines = plan_text(build(spark, sf0001, "case_exclusion_report")).splitlines()
    scan_at = next(i for i, line in enumerate(lines) if "case_reports.parquet" in line)
    first = next(line for line in reversed(lines[:scan_at]) if "Exchange" in line)
    assert "__a" in first and "__b" in first and "res_county" not in first and "race" not in first, first
