"""Per-county chi-square tests of case counts against the census.

``county_fit`` is the test the county analysis is after: do a county's eligible cases
follow the census shares of its twelve groups? ``county_independence_as_written`` keeps
what earlier analyses computed, an independence test between the list of counts and
the list of shares, for comparison with earlier results.

Both start from the wide comparison row, which already holds a county's twelve counts
and shares, so each test is an expression on that row and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseshare.domains import GROUPS
from caseshare.operators.ranking import false_discovery_rate
from caseshare.operators.stats import goodness_of_fit_row, independence_test_row
from caseshare.plans.compare import comparison_wide


def county_fit(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county: statistic, dof, p_value and status of the goodness-of-fit test."""
    wide = comparison_wide(cases, census, "county")
    return goodness_of_fit_row(wide, ["FIPS"], [f"obs_{g}" for g in GROUPS], [f"cs_{g}" for g in GROUPS],
                               "observed_total")


def county_fit_fdr(cases: DataFrame, census: DataFrame) -> DataFrame:
    """:func:`county_fit` with ``q_value``, the Benjamini-Hochberg adjusted p-value over all
    counties with a p-value.

    Testing thousands of counties at once flags some by chance: at p < 0.05 about one in
    twenty counties whose cases do follow the census. Flagging counties with q below a
    level instead keeps the expected share of such false flags among all flagged counties
    at that level.
    """
    return false_discovery_rate(county_fit(cases, census), "p_value", ["FIPS"])


def state_fit(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census state: the goodness-of-fit test of its twelve group case counts against the
    state's census shares. A case's state comes from its county key (floor of key / 1000)."""
    wide = comparison_wide(cases, census, "state")
    return goodness_of_fit_row(wide, ["STATE", "STNAME"], [f"obs_{g}" for g in GROUPS],
                               [f"cs_{g}" for g in GROUPS], "observed_total")


def county_independence_as_written(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Per census county: independence test of counts against shares, the legacy computation.

    A county whose shares are all null has no pairs and reports ``single_level``.
    """
    wide = comparison_wide(cases, census, "county")
    return independence_test_row(wide, ["FIPS"], [f"obs_{g}" for g in GROUPS], [f"cs_{g}" for g in GROUPS])
