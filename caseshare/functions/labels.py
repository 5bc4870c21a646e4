"""Display labels: group names and rounded value labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseshare.domains import GROUPS, graph_name
from caseshare.functions.sql import case_map, ident


def group_label(group: Column | str) -> Column:
    """Display label of a group key: ``WA_MALE`` -> ``White (M)``; unknown keys give null."""
    if isinstance(group, str):
        return F.expr(case_map(ident(group), {key: graph_name(key) for key in GROUPS}))
    g = group
    expr = None
    for key in GROUPS:
        expr = (F.when(g == key, F.lit(graph_name(key))) if expr is None
                else expr.when(g == key, F.lit(graph_name(key))))
    return expr


def percent_label(value: Column | str) -> Column:
    """A fraction as a whole percentage: rounded half to even to two places, then x100.

    0.29 -> ``'29 %'``, 0.125 -> ``'12 %'``; null stays null. The product is rounded
    again before the cast because 0.29 * 100 is 28.999... in binary.
    """
    v = F.col(value) if isinstance(value, str) else value
    pct = F.round(F.bround(v, 2) * 100).cast("int")
    return F.concat(pct.cast("string"), F.lit(" %"))


def decimal_label(value: Column | str, places: int = 2) -> Column:
    """A value rounded half to even to ``places`` decimals, as text: -0.0512 -> ``'-0.05'``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.bround(v, places).cast("string")
