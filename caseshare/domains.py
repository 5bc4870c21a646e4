"""Fixed vocabularies of the analysis: race names and census codes, sexes, groups, labels.

These values must match the case line list and the census estimate file exactly, so they
are stated once here and every other module refers to them.
"""

from __future__ import annotations

# Race names used in the case line list, each with its census race code, in the column
# order of the census estimate file (WA, BA, IA, AA, NA, TOM). The census code NA is
# Native Hawaiian/Other Pacific Islander and never means a missing value.
RACE_CODES: dict[str, str] = {
    "White": "WA",
    "Black": "BA",
    "American Indian/Alaska Native": "IA",
    "Asian": "AA",
    "Native Hawaiian/Other Pacific Islander": "NA",
    "Multiple/Other": "TOM",
}
CODE_TO_RACE: dict[str, str] = {code: name for name, code in RACE_CODES.items()}
RACE_CODE_ORDER: tuple[str, ...] = tuple(RACE_CODES.values())

# Sex values of the case line list, and the suffix each takes in a census column name.
SEX_SUFFIX: dict[str, str] = {"Male": "MALE", "Female": "FEMALE"}

# The twelve sex-by-race groups, spelled as census count columns: WA_MALE, WA_FEMALE, ...
GROUPS: tuple[str, ...] = tuple(
    f"{code}_{suffix}" for code in RACE_CODE_ORDER for suffix in ("MALE", "FEMALE")
)

# Census count columns: the three totals followed by the twelve groups.
TOTAL_COLUMNS: tuple[str, ...] = ("TOT_POP", "TOT_MALE", "TOT_FEMALE")
COUNT_COLUMNS: tuple[str, ...] = TOTAL_COLUMNS + GROUPS

# Shares of the county population profile: each sex and group of the total population,
# then each race's share of the female population.
PROFILE_SHARE_COLUMNS: tuple[str, ...] = (
    ("PCT_MALE", "PCT_FEMALE") + tuple(f"PCT_{g}" for g in GROUPS)
    + tuple(f"PCT_BY_F_{code}_FEMALE" for code in RACE_CODE_ORDER))

# Values that mark an unknown sex or race in the case line list, besides a real null.
SENTINELS: tuple[str, ...] = ("Missing", "Unknown")

# The age band of minors, excluded from every comparison.
MINOR_AGE_GROUP = "0 - 17 years"

# Adult age bands of the case line list, youngest first, each with the first and last census
# age code it spans. The first band takes in residents from 15, as census ages come in fives.
AGE_BANDS: dict[str, tuple[int, int]] = {
    "18 to 49 years": (4, 10),
    "50 to 64 years": (11, 13),
    "65+ years": (14, 18),
}

# Census codes for the 2019 estimate and the age codes for residents aged 15 and over.
CENSUS_YEAR_2019 = 12
ADULT_MIN_AGEGRP = 4
ADULT_MAX_AGEGRP = 18

# Series names of a comparison: the census share and the observed case share.
CENSUS_SERIES = "Census Proportion"
OBSERVED_SERIES = "COVID-19 Tests Proportion"


def group_code(group: str) -> str:
    """Race code of a group key: ``NA_FEMALE`` -> ``NA``."""
    return group.rsplit("_", 1)[0]


def group_sex(group: str) -> str:
    """Sex suffix of a group key: ``NA_FEMALE`` -> ``FEMALE``."""
    return group.rsplit("_", 1)[1]


def graph_name(group: str) -> str:
    """Display label of a group: the race name plus ``(M)`` or ``(F)``."""
    return f"{CODE_TO_RACE[group_code(group)]} ({group_sex(group)[0]})"
