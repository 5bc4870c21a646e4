"""Pearson chi-square tests computed for every geography at once.

Two forms of each test. The grouped form is an aggregate over a long table with one row
per geography and cell, for cells of any number. The row-wise form evaluates the test as
an expression on a row that already holds every cell (a county's twelve counts and
shares), so it needs no grouping and no shuffle. Either way thousands of counties are
tested in one distributed job instead of a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseshare.functions.chisq import chi_square_upper_tail, chi_square_upper_tail_sql
from caseshare.functions.sql import ident


def _null_double():
    return F.lit(None).cast("double")


def goodness_of_fit(df: DataFrame, keys: Sequence[str], observed: str = "observed_count",
                    share: str = "census_share", total: str | None = None) -> DataFrame:
    """Goodness-of-fit test of observed counts against expected shares, per key.

    N is the sum of observed counts of a key (or the ``total`` column when the caller
    already has it) and E = N x share. Cells with E = 0 and O = 0 are dropped;
    statistic = sum (O - E)^2 / E, dof = cells - 1, p_value = chi-square upper tail.

    ``status`` is ``ok``, or, with null results: ``no_cases`` when N = 0,
    ``zero_expected`` when a cell has O > 0 but E = 0, ``single_level`` when one cell
    remains, ``no_census`` when a share is null.
    """
    o = F.col(observed).cast("double")
    n_total = F.col(total) if total else F.sum(F.col(observed)).over(Window.partitionBy(*keys))
    cells = df.withColumn("__N", n_total.cast("double")).withColumn("__E", F.col("__N") * F.col(share))
    e = F.col("__E")
    dropped = F.coalesce(e == 0, F.lit(False)) & (o == 0)
    kept = ~dropped
    summary = cells.groupBy(*keys).agg(
        F.max("__N").alias("__N"),
        F.count_if(kept).alias("__cells"),
        F.count_if((o > 0) & F.coalesce(e == 0, F.lit(False))).alias("__zero_expected"),
        F.count_if(F.col(share).isNull()).alias("__null_share"),
        F.sum(F.when(kept & (e > 0), (o - e) * (o - e) / e)).alias("__stat"),
    )
    status = (F.when(F.coalesce(F.col("__N"), F.lit(0.0)) == 0, F.lit("no_cases"))
              .when(F.col("__zero_expected") > 0, F.lit("zero_expected"))
              .when(F.col("__cells") <= 1, F.lit("single_level"))
              .when(F.col("__null_share") > 0, F.lit("no_census"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    tested = summary.select(
        *keys,
        F.when(ok, F.col("__stat")).otherwise(_null_double()).alias("statistic"),
        F.when(ok, (F.col("__cells") - 1).cast("int")).otherwise(F.lit(None).cast("int")).alias("dof"),
        status.alias("status"),
    )
    p_value = chi_square_upper_tail("statistic", "dof").alias("p_value")
    return tested.select(*keys, "statistic", "dof", p_value, "status")


def independence_test(df: DataFrame, keys: Sequence[str], x: str, y: str,
                      with_size: bool = False) -> DataFrame:
    """Chi-square independence test on the cross-tabulation of two columns' values, per key.

    Rows with a null ``y`` are left out. With n_ij the number of rows holding the i-th
    distinct ``x`` and j-th distinct ``y``, and r_i, c_j the margins:
    statistic = N (sum n_ij^2 / (r_i c_j) - 1), floored at 0, dof = (R - 1)(C - 1).
    A 2 x 2 table takes Yates' continuity correction,
    N max(0, |ad - bc| - N/2)^2 / (r1 r2 c1 c2). Fewer than two values on either side
    gives status ``single_level`` and null results.

    ``with_size=True`` adds the table's size -- ``n`` rows, ``x_levels`` and ``y_levels``
    distinct values -- and Cramer's V, sqrt(statistic / (n (min(levels) - 1))), an effect
    size that, unlike the p-value, does not shrink towards 0 as n grows.
    """
    pairs = df.where(F.col(y).isNotNull())
    cells = pairs.groupBy(*keys, x, y).agg(F.count(F.lit(1)).alias("__n"))
    return independence_of_counts(cells, keys, x, y, "__n", with_size)


def independence_of_counts(counts: DataFrame, keys: Sequence[str], x: str, y: str, n: str,
                           with_size: bool = False) -> DataFrame:
    """:func:`independence_test` for rows that already hold the count ``n`` of each cell."""
    cells = (counts.select(*keys, x, y, F.col(n).alias("__n"))
             .withColumn("__r", F.sum("__n").over(Window.partitionBy(*keys, x)))
             .withColumn("__c", F.sum("__n").over(Window.partitionBy(*keys, y))))
    n = F.col("__n").cast("double")
    summary = cells.groupBy(*keys).agg(
        F.sum("__n").cast("double").alias("__N"),
        F.count_distinct(x).alias("__R"),
        F.count_distinct(y).alias("__C"),
        F.sum(n / F.col("__r") * (n / F.col("__c"))).alias("__S"),
        F.min(F.struct(F.col(x), F.col(y), n.alias("n"), F.col("__r").cast("double").alias("r"),
                       F.col("__c").cast("double").alias("c"))).alias("__cell"),
    )
    big_n = F.col("__N")
    a, r1, c1 = F.col("__cell.n"), F.col("__cell.r"), F.col("__cell.c")
    # For a 2 x 2 table |ad - bc| = |a N - r1 c1| for any one cell a with margins r1, c1.
    yates = big_n * F.pow(F.greatest(F.abs(a * big_n - r1 * c1) - big_n / 2, F.lit(0.0)), 2) / (
        r1 * (big_n - r1) * c1 * (big_n - c1))
    general = F.greatest(big_n * (F.col("__S") - 1), F.lit(0.0))
    single = (F.col("__R") < 2) | (F.col("__C") < 2)
    two_by_two = (F.col("__R") == 2) & (F.col("__C") == 2)
    stat = F.when(single, _null_double()).when(two_by_two, yates).otherwise(general)
    dof = (F.when(single, F.lit(None).cast("int"))
           .otherwise(((F.col("__R") - 1) * (F.col("__C") - 1)).cast("int")))
    tested = summary.select(
        *keys,
        stat.alias("statistic"),
        dof.alias("dof"),
        F.when(single, F.lit("single_level")).otherwise(F.lit("ok")).alias("status"),
        F.col("__N").cast("bigint").alias("n"),
        F.col("__R").cast("int").alias("x_levels"),
        F.col("__C").cast("int").alias("y_levels"),
    )
    p_value = chi_square_upper_tail("statistic", "dof").alias("p_value")
    if not with_size:
        return tested.select(*keys, "statistic", "dof", p_value, "status")
    cramers_v = F.sqrt(F.try_divide(F.col("statistic"),
                                    F.col("n") * (F.least("x_levels", "y_levels") - 1))).alias("cramers_v")
    return tested.select(*keys, "n", "x_levels", "y_levels", "statistic", "dof", p_value, cramers_v, "status")


# Row-wise forms ----------------------------------------------------------------------
#
# When all cells of one test already sit in one row (twelve group counts and shares of a
# county), the test is an expression on that row: no grouping, no shuffle.


def goodness_of_fit_row(df: DataFrame, keys: Sequence[str], observed: Sequence[str],
                        shares: Sequence[str], total: str) -> DataFrame:
    """:func:`goodness_of_fit` for rows holding every cell: observed count columns, the
    matching expected share columns and the row's total count."""
    n = f"CAST({ident(total)} AS DOUBLE)"
    cells = []
    for o_col, s_col in zip(observed, shares):
        o, s = f"CAST({ident(o_col)} AS DOUBLE)", ident(s_col)
        e = f"({n} * {s})"
        cells.append((o, s, e, f"(coalesce({e} = 0, false) AND {o} = 0)"))
    kept = " + ".join(f"(CASE WHEN {d} THEN 0 ELSE 1 END)" for _, _, _, d in cells)
    zero_expected = " + ".join(f"(CASE WHEN {o} > 0 AND coalesce({e} = 0, false) THEN 1 ELSE 0 END)"
                               for o, _, e, _ in cells)
    null_share = " + ".join(f"(CASE WHEN {s} IS NULL THEN 1 ELSE 0 END)" for _, s, _, _ in cells)
    terms = ", ".join(f"CASE WHEN NOT {d} AND {e} > 0 THEN ({o} - {e}) * ({o} - {e}) / {e} END"
                      for o, _, e, d in cells)
    # Null cells are skipped, as an aggregate sum would skip them.
    stat = (f"aggregate(filter(array({terms}), t -> t IS NOT NULL), CAST(NULL AS DOUBLE), "
            f"(acc, t) -> coalesce(acc, 0D) + t)")
    status = (f"CASE WHEN coalesce({n}, 0D) = 0 THEN 'no_cases' "
              f"WHEN ({zero_expected}) > 0 THEN 'zero_expected' "
              f"WHEN ({kept}) <= 1 THEN 'single_level' "
              f"WHEN ({null_share}) > 0 THEN 'no_census' ELSE 'ok' END")
    tested = df.selectExpr(*[ident(k) for k in keys], f"{status} AS status", f"{stat} AS __stat",
                           f"CAST(({kept}) - 1 AS INT) AS __dof")
    return tested.selectExpr(
        *[ident(k) for k in keys],
        "CASE WHEN status = 'ok' THEN __stat END AS statistic",
        "CASE WHEN status = 'ok' THEN __dof END AS dof",
        f"CASE WHEN status = 'ok' THEN {_tail_sql('__stat', '__dof')} END AS p_value",
        "status")


def independence_test_row(df: DataFrame, keys: Sequence[str], x: Sequence[str], y: Sequence[str]) -> DataFrame:
    """:func:`independence_test` for rows holding every (x, y) pair in paired columns.

    The pairs with a non-null y form an array; every cross-tabulation count and margin is
    a count over that (short) array, so the test is an expression on the row.
    """
    pairs = ", ".join(f"named_struct('x', {ident(a)}, 'y', {ident(b)})" for a, b in zip(x, y))
    with_pairs = df.selectExpr(*[ident(k) for k in keys],
                               f"filter(array({pairs}), p -> p.y IS NOT NULL) AS __pairs")
    n_of = "size(filter(__pairs, q -> q.x = {p}.x AND q.y = {p}.y))"
    r_of = "size(filter(__pairs, q -> q.x = {p}.x))"
    c_of = "size(filter(__pairs, q -> q.y = {p}.y))"
    sums = with_pairs.selectExpr(
        *[ident(k) for k in keys],
        "CAST(size(__pairs) AS DOUBLE) AS __N",
        "size(array_distinct(transform(__pairs, p -> p.x))) AS __R",
        "size(array_distinct(transform(__pairs, p -> p.y))) AS __C",
        "aggregate(__pairs, 0D, (acc, p) -> acc + CAST({n} AS DOUBLE) / ({r} * {c})) AS __S".format(
            n=n_of.format(p="p"), r=r_of.format(p="p"), c=c_of.format(p="p")),
        "CAST({n} AS DOUBLE) AS __a".format(n=n_of.format(p="__pairs[0]")),
        "CAST({r} AS DOUBLE) AS __r1".format(r=r_of.format(p="__pairs[0]")),
        "CAST({c} AS DOUBLE) AS __c1".format(c=c_of.format(p="__pairs[0]")))
    single = "(__R < 2 OR __C < 2)"
    yates = ("__N * pow(greatest(abs(__a * __N - __r1 * __c1) - __N / 2, 0D), 2) "
             "/ (__r1 * (__N - __r1) * __c1 * (__N - __c1))")
    tested = sums.selectExpr(
        *[ident(k) for k in keys],
        f"CASE WHEN {single} THEN CAST(NULL AS DOUBLE) WHEN __R = 2 AND __C = 2 THEN {yates} "
        f"ELSE greatest(__N * (__S - 1), 0D) END AS statistic",
        f"CASE WHEN {single} THEN CAST(NULL AS INT) ELSE CAST((__R - 1) * (__C - 1) AS INT) END AS dof",
        f"CASE WHEN {single} THEN 'single_level' ELSE 'ok' END AS status")
    return tested.selectExpr(*[ident(k) for k in keys], "statistic", "dof",
                             f"{_tail_sql('statistic', 'dof')} AS p_value", "status")


def _tail_sql(statistic: str, dof: str) -> str:
    return chi_square_upper_tail_sql(ident(statistic), ident(dof))
