"""Recovering suppressed census cells from the totals published beside them.

A hidden race-by-sex cell is settled where it is the only one hidden in a sum whose total is
known: among the six races of its sex in its row, or among the age groups of its county and
year. A cell filled by one sum can settle another, so both are applied until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseshare.domains import GROUPS, RACE_CODE_ORDER, SEX_SUFFIX
from caseshare.functions.sql import ident
from caseshare.operators.reshape import explode_groups
from caseshare.plans.population import national_residents
from caseshare.session import shared_folder

LAST_AGE_GROUP = 18   # age groups 1 to 18 add up to group 0


def _filled(columns: list[str], values: dict[str, str], negative: bool = False) -> list[str]:
    """All columns, the null cells among ``values`` filled with them, by default unless negative."""
    least = "IS NOT NULL" if negative else ">= 0"
    return [f"coalesce({ident(c)}, CASE WHEN {values[c]} {least} THEN {values[c]} END) AS {ident(c)}"
            if c in values else ident(c) for c in columns]


def fill_from_sex_totals(census: DataFrame, negative: bool = False) -> DataFrame:
    """Fill each cell that is the only one hidden among the six of its sex in its row.

    Totals that don't add up can give a negative count, which is kept only on request.
    """
    values = {}
    for sex in SEX_SUFFIX.values():
        cells = [ident(f"{race}_{sex}") for race in RACE_CODE_ORDER]
        hidden = " + ".join(f"int({c} IS NULL)" for c in cells)
        known = " + ".join(f"coalesce({c}, 0)" for c in cells)
        for race in RACE_CODE_ORDER:
            values[f"{race}_{sex}"] = f"CASE WHEN {hidden} = 1 THEN TOT_{sex} - ({known}) END"
    return census.selectExpr(*_filled(census.columns, values, negative))


def fill_from_age_totals(census: DataFrame) -> DataFrame:
    """Fill each cell that is the only one hidden among the age groups of its county and year.

    Group 0 must be the sum of the other eighteen, so all nineteen have to be there.
    """
    place = "OVER (PARTITION BY STATE, COUNTY, YEAR)"
    complete = f"count_if(AGEGRP BETWEEN 0 AND {LAST_AGE_GROUP}) {place} = {LAST_AGE_GROUP + 1}"
    values = {}
    for group in GROUPS:
        rest = f"sum(IF(AGEGRP = 0, 1, -1) * coalesce({ident(group)}, 0)) {place}"
        values[group] = (f"CASE WHEN {complete} AND count_if({ident(group)} IS NULL) {place} = 1 "
                         f"THEN IF(AGEGRP = 0, -1, 1) * {rest} END")
    return census.selectExpr(*_filled(census.columns, values))


def recover_cells(census: DataFrame) -> DataFrame:
    """The census rows with every cell filled that the totals settle.

    Adds ``recovered``, the names of the row's filled columns joined by commas, and
    ``still_hidden``, how many of its cells remain null. Only counties and years with a hidden
    cell take part in the rounds; each round is written to the shared checkpoint folder.
    """
    shared_folder(census.sparkSession)
    nulls = " + ".join(f"int({ident(g)} IS NULL)" for g in GROUPS)
    was_hidden = ", ".join(f"IF({ident(g)} IS NULL, '{g}', NULL)" for g in GROUPS)
    marked = census.selectExpr("*", f"array({was_hidden}) AS __hidden",
                               f"max({nulls}) OVER (PARTITION BY STATE, COUNTY, YEAR) > 0 AS __open")
    rest = marked.where("__open").checkpoint()
    left = None
    while left != (now := rest.selectExpr(f"coalesce(sum({nulls}), 0) AS n").first()["n"]):
        left, rest = now, fill_from_age_totals(fill_from_sex_totals(rest)).checkpoint()
    filled = ", ".join(f"IF({ident(g)} IS NOT NULL, __hidden[{i}], NULL)" for i, g in enumerate(GROUPS))
    return marked.where("NOT __open").union(rest).selectExpr(
        *map(ident, census.columns), f"concat_ws(',', {filled}) AS recovered", f"{nulls} AS still_hidden")


def national_shares(census: DataFrame) -> DataFrame:
    """Per group: the nation's adult residents and their share of all, null where a cell is hidden."""
    shares = [f"try_divide(CAST({ident(g)} AS DOUBLE), CAST(TOT_POP AS DOUBLE)) AS {ident('share_' + g)}" for g in GROUPS]
    return explode_groups(national_residents(census).selectExpr("*", *shares), [],
                          {"residents": "{g}", "census_share": "share_{g}"})
