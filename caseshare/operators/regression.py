"""Ordinary least squares from one aggregate over the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this share of its largest eigenvalue the covariates' correlation matrix counts as singular.
SINGULAR = 1e-12


def solve_moments(n: int, means: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors, intercept first, from means and population covariances.

    The outcome comes last in both. None without a unique solution or a spare row.
    """
    k = len(means) - 1
    scale = np.sqrt(np.diag(cov)[:k])
    if n < k + 2 or not (scale > 0).all():
        return None
    corr = cov[:k, :k] / np.outer(scale, scale)
    eigen = np.linalg.eigvalsh(corr)
    if eigen[0] <= SINGULAR * eigen[-1]:
        return None
    inverse = np.linalg.inv(corr) / np.outer(scale, scale)
    slopes = inverse @ cov[:k, k]
    residual = max(cov[k, k] - slopes @ cov[:k, k], 0.0) * n / (n - k - 1)
    errors = np.sqrt(residual * np.diag(inverse) / n)
    at_mean = np.sqrt(residual * (1 + means[:k] @ inverse @ means[:k]) / n)
    return np.append(means[k] - slopes @ means[:k], slopes), np.append(at_mean, errors)


def least_squares(df: DataFrame, outcome: str, covariates: Sequence[str], counted_as: str = "rows") -> DataFrame:
    """Regress ``outcome`` on ``covariates`` and an intercept over rows where none is null.

    One row per term: ``term``, the number of rows used, ``coefficient`` and its classical
    ``std_error``; the last two are null without a unique solution or with no row to spare.
    Spark adds up means and covariances; only that one row of sums is solved in Python.
    """
    columns = [*covariates, outcome]
    size = len(columns)
    used = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    moments = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in columns for b in columns]).alias("cov"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                solved = row.n and solve_moments(row.n, np.array(row.means, float),
                                                 np.array(row.cov, float).reshape(size, size))
                coefficient, error = solved or ([None] * size, [None] * size)
                yield pd.DataFrame({"term": ["intercept", *covariates], counted_as: row.n,
                                    "coefficient": coefficient, "std_error": error})

    return moments.mapInPandas(solve, f"term string, `{counted_as}` bigint, coefficient double, std_error double")


MOST_STEPS = 50
STEP_DONE = 1e-9       # largest change of a coefficient, on the scale of its column, in the last step


def _poisson_sums(batches: Iterator[pd.DataFrame], beta: np.ndarray) -> Iterator[pd.DataFrame]:
    """Of a partition: information matrix, score, log-likelihood and Pearson statistic, one after the other."""
    k = len(beta)
    total = np.zeros(k * k + k + 2)
    for batch in batches:
        values = batch.to_numpy(float)
        y, exposure, x = values[:, 0], values[:, 1], values[:, 2:]
        mean = exposure * np.exp(np.clip(x @ beta, -500, 500))
        total += np.concatenate([((x * mean[:, None]).T @ x).ravel(), x.T @ (y - mean),
                                 [(y * (x @ beta) - mean).sum(), ((y - mean) ** 2 / mean).sum()]])
    yield pd.DataFrame({"sums": [total]})


def poisson_regression(df: DataFrame, outcome: str, exposure: str, terms: Sequence[str]
                       ) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors of log E(outcome) = log exposure + intercept + terms.

    Newton's method; every step is one pass that sends one row of sums per partition, so ``df``
    should be stored. Standard errors are scaled by the Pearson statistic, as counts mostly
    vary more than the model says. None without a unique finite maximum, or with no row to spare.
    """
    columns = [F.col(c).cast("double").alias(c) for c in (outcome, exposure, *terms)]
    used = df.select(*columns[:2], F.lit(1.0).alias("intercept"), *columns[2:]).na.drop()
    n, total, exposed, *squares = used.agg(F.count(F.lit(1)), F.sum(outcome), F.sum(exposure),
                                           *[F.avg(F.col(t) ** 2) for t in terms]).first()
    k = len(terms) + 1
    if n <= k or not total:
        return None

    def sums(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
        parts = used.mapInPandas(lambda batches: _poisson_sums(batches, beta), "sums array<double>").collect()
        whole = np.sum([r["sums"] for r in parts], axis=0)
        return whole[:k * k].reshape(k, k), whole[k * k:-2], whole[-2], whole[-1]

    scale = np.sqrt([1.0, *squares])
    beta = np.zeros(k)
    beta[0] = np.log(total / exposed)
    information, score, likelihood, pearson = sums(beta)
    for _ in range(MOST_STEPS):
        size = np.sqrt(np.diag(information))
        if not (size > 0).all():
            return None
        eigen = np.linalg.eigvalsh(information / np.outer(size, size))
        if eigen[0] <= SINGULAR * eigen[-1]:
            return None
        inverse = np.linalg.inv(information / np.outer(size, size)) / np.outer(size, size)
        step = inverse @ score
        if (np.abs(step) * scale).max() < STEP_DONE:
            return beta, np.sqrt(np.diag(inverse) * pearson / (n - k))
        tried = sums(beta + step)
        while not tried[2] >= likelihood - 1e-9 * abs(likelihood):      # overshot: go half as far
            step = step / 2
            tried = sums(beta + step)
        beta, (information, score, likelihood, pearson) = beta + step, tried
    return None
