"""Small hand-built tables for unit tests. All rows are made up for the tests."""

from __future__ import annotations

from caseshare.domains import COUNT_COLUMNS, GROUPS

CASE_SCHEMA = ("res_state string, state_fips_code int, county_fips_code bigint, age_group string, "
               "sex string, race string, release_ts timestamp")

CENSUS_SCHEMA = ("SUMLEV string, STATE string, COUNTY string, STNAME string, CTYNAME string, YEAR int, AGEGRP int, "
                 + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))

RACE_NAME = {"WA": "White", "BA": "Black", "IA": "American Indian/Alaska Native", "AA": "Asian",
             "NA": "Native Hawaiian/Other Pacific Islander", "TOM": "Multiple/Other"}


def census_rows(state: str, county: str, stname: str, ctyname: str, groups: dict[str, int],
                year: int = 12, agegrp: int = 4) -> list[tuple]:
    """One census row holding the given group counts (others 0), totals derived."""
    counts = {g: groups.get(g, 0) for g in GROUPS}
    male = sum(v for g, v in counts.items() if g.endswith("_MALE"))
    female = sum(v for g, v in counts.items() if g.endswith("_FEMALE"))
    values = [male + female, male, female] + [counts[g] for g in GROUPS]
    return [("050", state, county, stname, ctyname, year, agegrp, *values)]


def case_rows(fips: int | None, group: str, n: int, state: str = "NY", age: str = "18 to 49 years",
              state_code: int | None = None) -> list[tuple]:
    """``n`` eligible case rows of one group in one county."""
    code, sex = group.rsplit("_", 1)
    return [(state, state_code, fips, age, sex.capitalize(), RACE_NAME[code], None)] * n
