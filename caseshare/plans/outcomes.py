"""How often cases led to hospital, intensive care or death, by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.sql import literal
from caseshare.plans.compare import grouped_cases

# Each outcome with the line-list column that records it as Yes or No.
OUTCOMES = {"hosp": "hosp_yn", "icu": "icu_yn", "death": "death_yn"}


def outcome_disparity(cases: DataFrame) -> DataFrame:
    """Per outcome and group: cases with a known outcome, those that had it, their risk, and
    the number to expect had the group shared the risk of all groups at each age.

    ``ratio`` above 1 means more such outcomes than the group's ages explain. All 36 rows
    are there even without cases, with counts of 0 and null quotients.

    The line list is reduced to one row per age band and group before anything else.
    """
    counts = [F.expr(f"count_if({col} {test}) AS {outcome}_{name}")
              for outcome, col in OUTCOMES.items()
              for name, test in (("known", "IN ('Yes', 'No')"), ("yes", "= 'Yes'"))]
    stacked = ", ".join(f"{literal(o)}, {o}_known, {o}_yes" for o in OUTCOMES)
    by_age = (grouped_cases(cases).groupBy("age_group", "sex_race").agg(*counts)
              .selectExpr("age_group", "sex_race", f"stack({len(OUTCOMES)}, {stacked}) AS (outcome, known, yes)"))
    same_age = "OVER (PARTITION BY outcome, age_group)"
    expected = by_age.selectExpr(
        "outcome", "sex_race", "known", "yes",
        f"known * try_divide(CAST(sum(yes) {same_age} AS DOUBLE), sum(known) {same_age}) AS expected")
    found = expected.groupBy("outcome", "sex_race").agg(
        F.sum("known").alias("known"), F.sum("yes").alias("yes"), F.sum("expected").alias("expected"))
    every = (cases.sparkSession.range(1)
             .select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
             .select("outcome", F.explode(F.array(*map(F.lit, GROUPS))).alias("sex_race")))
    full = every.join(found, ["outcome", "sex_race"], "left").na.fill(0, ["known", "yes", "expected"])
    return full.selectExpr("outcome", "sex_race", "known", "yes",
                           "try_divide(CAST(yes AS DOUBLE), CAST(known AS DOUBLE)) AS risk", "expected",
                           "try_divide(CAST(yes AS DOUBLE), expected) AS ratio")
