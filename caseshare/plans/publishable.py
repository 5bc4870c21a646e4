"""Case counts safe to publish: small ones are hidden, and the totals don't give them away.

A state's counts form a table of counties by groups, with sums along both sides. Whoever reads
it can subtract the counts shown from the sums, so other counts have to be hidden as well.

Every count can be seen as a flow from its county to its group, on to the state's row, to the
column of sums and back to the county: what enters a row or column leaves it again. A hidden
count could then also have another value exactly if hidden counts form a circle through it,
along which one case more can flow. Counts of 0 can only grow, so they are passed one way only.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import county_fips, parse_code
from caseshare.operators.aggregates import group_counts_wide
from caseshare.plans.compare import grouped_cases

SMALL = 4      # counts from 1 to this one are never shown
ALL = "ALL"    # the sum over the groups

Cell = tuple[int, int]


def with_sums(counts: np.ndarray) -> np.ndarray:
    """The counts with a last column of row sums and a last row of column sums."""
    wide = np.column_stack([counts, counts.sum(axis=1)])
    return np.vstack([wide, wide.sum(axis=0)])


class _Table:
    """Counts with their sums, as flows between rows (0, 1, ...) and columns (-1, -2, ...)."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.tolist()
        self.last = (counts.shape[0] - 1, counts.shape[1] - 1)

    def ends(self, cell: Cell) -> tuple[int, int]:
        """Where the cell's flow starts and where it goes."""
        row, column = cell[0], -1 - cell[1]
        return (row, column) if (cell[0] == self.last[0]) == (cell[1] == self.last[1]) else (column, row)

    def count(self, cell: Cell) -> int:
        return self.counts[cell[0]][cell[1]]

    def steps(self, cells: Iterable[Cell]) -> dict[int, list[tuple[int, Cell]]]:
        """From each row or column, the ones that one more case can flow to, and the cell in between."""
        found: dict[int, list[tuple[int, Cell]]] = {}
        for cell in cells:
            start, stop = self.ends(cell)
            found.setdefault(start, []).append((stop, cell))
            back = found.setdefault(stop, [])
            if self.count(cell):
                back.append((start, cell))
        return found


def _circles(steps: dict[int, list[tuple[int, Cell]]]) -> dict[int, int]:
    """For each row or column, a number shared by all that can be reached from it and back."""
    seen: dict[int, int] = {}
    low: dict[int, int] = {}
    part: dict[int, int] = {}
    path: list[int] = []

    def visit(at: int) -> None:
        seen[at] = low[at] = len(seen)
        path.append(at)
        for to, _ in steps[at]:
            if to not in seen:
                visit(to)
                low[at] = min(low[at], low[to])
            elif to not in part:
                low[at] = min(low[at], seen[to])
        if low[at] == seen[at]:
            while at not in part:
                part[path.pop()] = at

    for at in steps:
        if at not in seen:
            visit(at)
    return part


def _only_ways(steps: dict[int, list[tuple[int, Cell]]]) -> set[Cell]:
    """The cells without which two parts of the table would no longer be connected."""
    seen: dict[int, int] = {}
    low: dict[int, int] = {}
    found = set()

    def visit(at: int, by: Cell | None) -> None:
        seen[at] = low[at] = len(seen)
        for to, cell in steps[at]:
            if cell == by:
                continue
            if to not in seen:
                visit(to, cell)
                low[at] = min(low[at], low[to])
                if low[to] > seen[at]:
                    found.add(cell)
            else:
                low[at] = min(low[at], seen[to])

    for at in steps:
        if at not in seen:
            visit(at, None)
    return found


def _settled(table: _Table, hidden: set[Cell]) -> set[Cell]:
    """The hidden cells that the shown ones leave only one value."""
    part = _circles(table.steps(hidden))
    apart = {c for c in hidden if len({part[end] for end in table.ends(c)}) > 1}
    both_ways: dict[int, list[tuple[int, Cell]]] = {}
    for cell in hidden - apart:
        start, stop = table.ends(cell)
        both_ways.setdefault(start, []).append((stop, cell))
        both_ways.setdefault(stop, []).append((start, cell))
    return apart | _only_ways(both_ways)


def _cover(table: _Table, steps: dict[int, list[tuple[int, Cell]]], cell: Cell, hidden: set[Cell]) -> set[Cell]:
    """The cells to hide so that ``cell`` lies on a circle, smaller counts first."""
    stop, start = table.ends(cell)
    waiting, reached = [(0.0, start, cell, start)], {}
    while stop not in reached:
        cost, at, by, before = heapq.heappop(waiting)
        if at in reached:
            continue
        reached[at] = (by, before)
        for to, over in steps[at]:
            if over != cell and to not in reached:
                more = 0.0 if over in hidden else 1 + math.log1p(table.count(over))
                heapq.heappush(waiting, (cost + more, to, over, at))
    cells, at = {cell}, stop
    while at != start:
        by, at = reached[at]
        cells.add(by)
    return cells


def cells_to_hide(counts: np.ndarray, small: int = SMALL) -> np.ndarray:
    """Which cells of a table with its sums (see :func:`with_sums`) to hide.

    All counts from 1 to ``small`` are hidden, no hidden count can be worked out, and showing
    any one of the others again would change that.
    """
    table = _Table(counts)
    least = {(int(i), int(j)) for i, j in np.argwhere((counts > 0) & (counts <= small))}
    every = table.steps(np.ndindex(counts.shape))
    hidden = set(least)
    while settled := _settled(table, hidden):
        hidden |= _cover(table, every, min(settled), hidden)
    shown_again = True
    while shown_again:
        shown_again = False
        for cell in sorted(hidden - least, key=lambda c: (-table.count(c), c)):
            if not _settled(table, hidden - {cell}):
                hidden.remove(cell)
                shown_again = True
    mask = np.zeros(counts.shape, bool)
    for cell in hidden:
        mask[cell] = True
    return mask


def publishable_case_counts(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per county and group the eligible cases, null where they must stay hidden.

    Each state has a row of its own (its code x 1000) with the sums over its counties, and
    each row a group ``ALL``. The census decides which counties there are. The line list is
    reduced to one row per county first, so a task holds one state's counties.
    """
    counties = census.select(parse_code("STATE").alias("state"), county_fips("STATE", "COUNTY").alias("FIPS")).where(
        "FIPS IS NOT NULL").distinct()
    counted = group_counts_wide(grouped_cases(cases), ["county_fips_code"])
    table = counties.join(counted, F.col("FIPS") == F.col("county_fips_code"), "left").na.fill(0, list(GROUPS))

    def publish(state: pd.DataFrame) -> pd.DataFrame:
        state = state.sort_values("FIPS")
        counts = with_sums(state[list(GROUPS)].to_numpy())
        places = [*state["FIPS"], state["state"].iloc[0] * 1000]
        shown = pd.array(counts.ravel(), "Int64")
        shown[cells_to_hide(counts).ravel()] = pd.NA
        return pd.DataFrame({"FIPS": np.repeat(places, len(GROUPS) + 1), "sex_race": [*GROUPS, ALL] * len(places),
                             "count": shown})

    return table.groupBy("state").applyInPandas(publish, "FIPS int, sex_race string, count bigint")
