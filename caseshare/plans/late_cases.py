"""How many cases to expect for recent months once late reports are in (chain ladder).

Cases of a month go on being released for months. How much a month's count grew from one lag
to the next, over all months for which both lags have passed, tells how much the counts of
recent months have yet to grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseshare.domains import GROUPS
from caseshare.functions.keys import group_key
from caseshare.functions.time import month_number, utc_month
from caseshare.operators.aggregates import group_counts_wide
from caseshare.operators.filters import eligible_predicate
from caseshare.operators.reshape import explode_groups
from caseshare.session import shared_folder


def _growth(triangle: DataFrame) -> DataFrame:
    """Per lag and group G: ``g_G``, the growth of a month's count from that lag to the end.

    ``triangle`` has the cases (``obs_G``) of each month by lag, and the first and last month
    of release. A lag at which nothing had been reported yet leaves the count as it is.
    """
    grown = (triangle.where("month >= first AND month < last")
             .selectExpr("*", "explode(sequence(0, last - month - 1)) AS d"))
    sums = [f"try_divide(sum(IF(lag <= d + 1, obs_{g}, 0)), sum(IF(lag <= d, obs_{g}, 0))) AS f_{g}" for g in GROUPS]
    factors = grown.groupBy("d").agg(*map(F.expr, sums))
    later = Window.orderBy(F.desc("d"))      # one row per lag
    return factors.select("d", *[F.product(F.coalesce(f"f_{g}", F.lit(1.0))).over(later).alias(f"g_{g}") for g in GROUPS])


def expected_late_cases(cases: DataFrame) -> DataFrame:
    """Per case month and group: cases reported so far and expected in the end, with their shares.

    Releases before the case month count as lag 0; cases without a month are left out. The
    line list is reduced to one row per case month and month of release before anything else.
    """
    shared_folder(cases.sparkSession)
    # Rows that aren't eligible have no group, but their releases count for the range of months.
    dated = cases.select("case_month", month_number("case_month").alias("month"),
                         month_number(utc_month("release_ts")).alias("released"),
                         F.when(eligible_predicate(), group_key("race", "sex")).alias("sex_race"))
    counted = group_counts_wide(dated, ["case_month", "month", "released"], prefix="obs_").checkpoint()
    bounds = counted.select(F.expr("named_struct('first', min(released), 'last', max(released))")).scalar()
    triangle = (counted.where("month IS NOT NULL").select("*", bounds.alias("releases"))
                .selectExpr("* EXCEPT (releases)", "releases.first", "releases.last",
                            "greatest(released - month, 0) AS lag"))
    counts = [f"obs_{g}" for g in GROUPS]
    months = (triangle.groupBy("case_month", "month", "last").agg(*[F.sum(c).alias(c) for c in counts])
              .where(" + ".join(counts) + " > 0"))
    joined = months.join(_growth(triangle), F.greatest(F.col("last") - F.col("month"), F.lit(0)) == F.col("d"), "left")
    expected = joined.selectExpr("case_month", *counts, *[f"obs_{g} * coalesce(g_{g}, 1D) AS e_{g}" for g in GROUPS])
    totals = [f"{' + '.join(f'{p}_{g}' for g in GROUPS)} AS {name}" for p, name in (("obs", "reports"), ("e", "expectation"))]
    long = explode_groups(expected.selectExpr("*", *totals), ["case_month", "reports", "expectation"],
                          {"reported": "obs_{g}", "expected": "e_{g}"})
    return long.selectExpr("case_month", "sex_race", "reported", "expected", "reported / reports AS reported_share",
                           "expected / expectation AS expected_share")
