"""Geography and group keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseshare.domains import RACE_CODES
from caseshare.functions.sql import case_map, ident


def parse_code(col: Column | str, type_name: str = "int") -> Column:
    """A numeric code held as text (``'06'``) as a number; text that is not a number is null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_name)


def parse_count(col: Column | str) -> Column:
    """A count written with thousands separators (``'12,345'``) as a bigint; bad text is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, ",", "").try_cast("bigint")


def county_fips(state: Column | str, county: Column | str, as_written: bool = False) -> Column:
    """Five-digit county key: state code x 1000 + county code, from text or numbers.

    ``as_written=True`` reproduces the legacy key, which multiplies state codes
    below 10 by 10000, so state 06 county 001 becomes 60001 instead of 6001.
    """
    s = parse_code(state)
    c = parse_code(county)
    if as_written:
        return F.when(s < 10, s * 10000 + c).otherwise(s * 1000 + c)
    return s * 1000 + c


def state_of_fips(fips: Column | str, as_written: bool = False) -> Column:
    """State code of a county key: floor division by 1000.

    ``as_written=True`` rounds the quotient half to even instead, as the legacy method
    did, which moves a county code of 500 or more to the next state code.
    """
    f = F.col(fips) if isinstance(fips, str) else fips
    if as_written:
        return F.bround(f.cast("decimal(20,0)") / F.lit(1000), 0).cast("bigint")
    return F.floor(f / F.lit(1000)).cast("bigint")


def race_code(race: Column | str) -> Column:
    """Census race code of a race name; any other value, and null, give a real null."""
    if isinstance(race, str):
        return F.expr(case_map(ident(race), RACE_CODES))
    r = race
    expr = None
    for name, code in RACE_CODES.items():
        expr = (F.when(r == name, F.lit(code)) if expr is None
                else expr.when(r == name, F.lit(code)))
    return expr


def group_key(race: Column | str, sex: Column | str, style: str = "census") -> Column:
    """Group key of a case from its race name and sex.

    ``style='census'`` gives ``WA_MALE`` (race code, then upper-case sex), the spelling of
    census columns; ``style='sex_first'`` gives ``Male_WA``. Null when the race has no
    census code, so an unmapped race never collides with the real code ``NA``.
    """
    if isinstance(race, str) and isinstance(sex, str):
        code_sql = case_map(ident(race), RACE_CODES)
        if style == "census":
            return F.expr(f"concat({code_sql}, '_', upper({ident(sex)}))")
        if style == "sex_first":
            return F.expr(f"concat({ident(sex)}, '_', {code_sql})")
        raise ValueError(f"unknown group key style: {style}")
    code = race_code(race)
    s = F.col(sex) if isinstance(sex, str) else sex
    if style == "census":
        return F.concat(code, F.lit("_"), F.upper(s))
    if style == "sex_first":
        return F.concat(s, F.lit("_"), code)
    raise ValueError(f"unknown group key style: {style}")
