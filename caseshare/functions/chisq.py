"""Upper tail of the chi-square distribution as a Spark column expression.

Spark has no gamma function, so the regularized incomplete gamma function is evaluated
with its two classical expansions, written as folds over their terms so that the whole
computation stays inside the JVM. Near the mean they need some multiple of sqrt(a) terms:

* for z < a + 1 the power series of the lower function P(a, z);
* otherwise the continued fraction of the upper function Q(a, z), evaluated backwards.

Here a = dof / 2 and z = statistic / 2. Degrees of freedom are whole numbers, so a is a
multiple of one half and ln Gamma(a) is a finite sum of logarithms. From a = 30 on, the
leading factor comes from Stirling's series instead, in a form without large cancelling terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseshare.functions.sql import ident

def chi_square_upper_tail_sql(statistic: str, dof: str) -> str:
    """SQL text of P(X >= statistic), X ~ chi-square(dof), for two SQL expressions.

    Null when either input is null or dof < 1; 1 for a zero statistic.
    """
    a = f"(CAST({dof} AS DOUBLE) / 2.0)"
    z = f"(CAST({statistic} AS DOUBLE) / 2.0)"
    whole = f"(floor({a}) = {a})"
    base = f"(CASE WHEN {whole} THEN 1.0D ELSE 0.5D END)"
    steps = f"CAST({a} - {base} AS INT)"
    terms = f"CAST(400 + 20 * sqrt({a}) AS INT)"
    # ln Gamma(a) = ln Gamma(base) + sum of ln(base + i), i = 0 .. steps - 1.
    ln_gamma = (f"((CASE WHEN {whole} THEN 0.0D ELSE {0.5 * math.log(math.pi)!r}D END) + "
                f"(CASE WHEN {steps} > 0 THEN aggregate(sequence(0, {steps} - 1), 0.0D, "
                f"(acc, i) -> acc + ln({base} + i)) ELSE 0.0D END))")
    # g = z^a e^-z / Gamma(a); it underflows to 0 for a huge statistic, which gives p = 0.
    small = f"exp({a} * ln(greatest({z}, 1e-300D)) - {z} - {ln_gamma})"
    off = f"(({z} - {a}) / {a})"
    large = (f"(sqrt({a} / (2 * pi())) * exp({a} * (log1p(greatest({off}, -1 + 1e-15D)) - {off}) "
             f"- 1 / (12 * {a}) + 1 / (360 * pow({a}, 3)) - 1 / (1260 * pow({a}, 5))))")
    g = f"(CASE WHEN {a} < 30 THEN {small} ELSE {large} END)"
    series = f"aggregate(sequence({terms}, 1, -1), 1.0D, (acc, i) -> 1.0D + {z} / ({a} + i) * acc)"
    fraction = (f"aggregate(sequence({terms}, 1, -1), 0.0D, "
                f"(acc, i) -> -(i * (i - {a})) / ({z} + 2 * i + 1 - {a} + acc))")
    p = (f"CASE WHEN {z} <= 0 THEN 1.0D "
         f"WHEN {z} < {a} + 1 THEN 1.0D - {g} / {a} * {series} "
         f"ELSE {g} / ({z} + 1.0D - {a} + {fraction}) END")
    return (f"CASE WHEN {statistic} IS NULL OR {dof} IS NULL OR {dof} < 1 THEN CAST(NULL AS DOUBLE) "
            f"ELSE least(greatest({p}, 0.0D), 1.0D) END")


def chi_square_upper_tail(statistic: str, dof: str) -> Column:
    """P(X >= statistic) for X ~ chi-square(dof), given the two column names."""
    return F.expr(chi_square_upper_tail_sql(ident(statistic), ident(dof)))
