"""Periods in which the mix of groups among a state's cases stayed the same."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from caseshare.domains import GROUPS
from caseshare.functions.keys import state_of_fips
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.reshape import explode_groups
from caseshare.plans.compare import grouped_cases

CUT_COST = 6.0   # times the logarithm of the state's cases


def best_periods(counts: np.ndarray, cut_cost: float) -> list[int]:
    """First rows of the periods into which rows of group counts are cut at the least cost.

    A period costs what its cases' groups hold in information, given the period's mix, and
    each cut ``cut_cost``. The best cuts up to each row follow from the best cuts before it.
    """
    so_far = np.vstack([np.zeros(counts.shape[1]), counts.cumsum(axis=0)])
    costs, starts = [0.0], [0]
    for end in range(1, len(so_far)):
        inside = so_far[end] - so_far[:end]
        total = inside.sum(axis=1, keepdims=True)
        surprise = -(inside * np.log(np.where(inside > 0, inside, 1) / np.where(inside > 0, total, 1))).sum(axis=1)
        whole = surprise + costs + cut_cost * (np.arange(end) > 0)
        starts.append(int(whole.argmin()))
        costs.append(float(whole.min()))
    found, end = [], len(counts)
    while end:
        end = starts[end]
        found.append(end)
    return found[::-1]


def case_mix_periods(cases: DataFrame) -> DataFrame:
    """Per state, period and group: first and last month, the group's cases and their share.

    Cases without a month or a county are left out. The line list is reduced to one row per
    state and month, so that each state's months meet in one small task.
    """
    known = grouped_cases(cases).where("case_month IS NOT NULL AND county_fips_code IS NOT NULL").select(
        state_of_fips("county_fips_code").alias("state"), "case_month", "sex_race")
    monthly = group_counts_wide(known, ["state", "case_month"])

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("case_month").reset_index(drop=True)
        counts = months[list(GROUPS)]
        starts = best_periods(counts.to_numpy(float), CUT_COST * float(np.log(counts.to_numpy().sum())))
        period = np.searchsorted(starts, np.arange(len(months)), side="right")
        sums = counts.groupby(period).sum()
        dates = months.groupby(period)["case_month"].agg(["first", "last"])
        return sums.assign(state=months["state"][0], period=sums.index, from_month=dates["first"], to_month=dates["last"])

    columns = ["state", "period", "from_month", "to_month"]
    wide = monthly.groupBy("state").applyInPandas(
        cut, ", ".join(["state int, period int, from_month string, to_month string", *[f"{g} bigint" for g in GROUPS]]))
    total = " + ".join(GROUPS)
    long = explode_groups(wide.selectExpr("*", f"{total} AS total"), [*columns, "total"], {"cases": "{g}"})
    return long.selectExpr("state", "period", "sex_race", "from_month", "to_month", "cases", "cases / total AS share")
