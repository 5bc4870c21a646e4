"""Recovering suppressed census cells. All counts are made up for the tests."""

from __future__ import annotations

import random

from caseshare import jobs
from caseshare.domains import COUNT_COLUMNS, GROUPS
from caseshare.plans import hidden_cells
from tests.helpers import CENSUS_SCHEMA, census_rows

AT = {c: 7 + i for i, c in enumerate(COUNT_COLUMNS)}


def county(seed: int, code: str = "001", year: int = 12) -> list[list]:
    """All ages and eighteen age groups of one county, with totals that add up."""
    rng = random.Random(seed)
    ages = [{g: rng.randint(0, 900) for g in GROUPS} for _ in range(18)]
    every = {g: sum(a[g] for a in ages) for g in GROUPS}
    return [list(census_rows("01", code, "Aland", f"County {code}", counts, year, age)[0])
            for age, counts in enumerate([every, *ages])]


def hide(rows: list[list], *cells: tuple[int, str]) -> list[list]:
    hidden = [list(r) for r in rows]
    for age, column in cells:
        hidden[age][AT[column]] = None
    return hidden


def recover(spark, rows):
    got = hidden_cells.recover_cells(spark.createDataFrame(rows, CENSUS_SCHEMA)).collect()
    return {(r.COUNTY, r.YEAR, r.AGEGRP): r for r in got}


def by_hand(rows: list[list]) -> list[list]:
    """The two rules applied in turn, cell by cell, until nothing changes."""
    cells = [dict(zip(COUNT_COLUMNS, r[7:])) for r in rows]
    while True:
        before = [dict(c) for c in cells]
        for rule in ("sex", "age"):
            found = []
            for i, row in enumerate(cells):
                for g in GROUPS:
                    sex = g.rsplit("_", 1)[1]
                    same_sex = [x for x in GROUPS if x.endswith("_" + sex)]
                    if row[g] is None and rule == "sex" and sum(row[x] is None for x in same_sex) == 1:
                        found.append((i, g, row[f"TOT_{sex}"] - sum(row[x] or 0 for x in same_sex)))
                    if row[g] is None and rule == "age" and len(cells) == 19 and sum(c[g] is None for c in cells) == 1:
                        others = sum(c[g] or 0 for c in cells[1:])
                        found.append((i, g, others if i == 0 else cells[0][g] - others))
            for i, g, value in found:
                if value >= 0:
                    cells[i][g] = value
        if cells == before:
            return [[*r[:7], *c.values()] for r, c in zip(rows, cells)]


def test_hidden_cells_come_back_as_they_were(spark):
    rows = county(1)
    # The second rule needs the first: two Asian male cells are hidden, one of them alone in its row.
    hidden = hide(rows, (4, "WA_MALE"), (4, "TOM_FEMALE"), (7, "AA_MALE"), (9, "AA_MALE"), (9, "IA_MALE"))
    got = recover(spark, hidden)
    assert [list(got["001", 12, age])[:22] for age in range(19)] == rows
    assert [got["001", 12, age].recovered for age in (3, 4, 7, 9)] == ["", "WA_MALE,TOM_FEMALE", "AA_MALE", "IA_MALE,AA_MALE"]
    assert all(r.still_hidden == 0 for r in got.values())


def test_cells_that_totals_do_not_settle_stay_hidden(spark):
    square = hide(county(2), *[(age, g) for age in (3, 5) for g in ("BA_MALE", "IA_MALE")])
    few_ages = hide(county(3, "002"), (3, "BA_MALE"), (3, "IA_MALE"))[:-1]
    negative = hide(county(4, "003"), (6, "BA_FEMALE"))
    negative[6][AT["TOT_FEMALE"]] = negative[0][AT["BA_FEMALE"]] = 0
    got = recover(spark, square + few_ages + negative)
    assert {k: r.still_hidden for k, r in got.items() if r.still_hidden} == {
        ("001", 12, 3): 2, ("001", 12, 5): 2, ("002", 12, 3): 2, ("003", 12, 6): 1}
    assert {r.recovered for r in got.values()} == {""}


def test_random_holes_match_a_cell_by_cell_search(spark):
    rng = random.Random(9)
    counties = [hide(county(i, f"{i:03}"), *[(rng.randint(0, 18), rng.choice(GROUPS)) for _ in range(rng.randint(0, 40))])
                for i in range(12)]
    got = recover(spark, [r for rows in counties for r in rows])
    for rows in counties:
        want = by_hand(rows)
        assert [list(got[r[2], 12, r[6]])[:22] for r in rows] == want
        assert [got[r[2], 12, r[6]].still_hidden for r in rows] == [sum(v is None for v in r[7:]) for r in want]


def test_every_national_share_is_known_once_cells_are_recovered(spark, sf001):
    before = hidden_cells.national_shares(jobs.load_census(spark, sf001)).where("census_share IS NULL").count()
    recovered = jobs.census_cells_recovered(spark, sf001)
    assert before > 0 and hidden_cells.national_shares(recovered).where("census_share IS NULL").count() == 0
    assert recovered.count() == jobs.load_census(spark, sf001).count()
