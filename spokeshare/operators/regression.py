"""Regressions fitted from sums, so that only a small matrix leaves the executors.

Linear fits need the sums of products of their columns, which Spark adds up per partition and
group. Logistic fits on factors need the counts of each combination of factors, however many rows
there are; the likelihood of those counts is that of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Newton steps after which a likelihood counts as having no finite maximum.
MOST_STEPS = 100


class LinearFit(NamedTuple):
    """A prediction: the target's mean plus a slope for each feature's distance from its mean."""

    features: Sequence[str]
    mean: float
    centres: list[float]
    slopes: list[float]

    def predicted(self) -> Column:
        terms = zip(self.features, self.slopes, self.centres, strict=True)
        return sum((F.lit(slope) * (F.col(f) - F.lit(centre)) for f, slope, centre in terms), F.lit(self.mean))


def product_sums(df: DataFrame, features: Sequence[str], target: str, weight: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Weighted sums of products of each pair among 1, the features and the target, per group."""
    columns = [F.lit(1.0), *(F.col(c).cast("double") for c in (*features, target))]
    weight = F.lit(1.0) if weight is None else weight
    pairs = combinations_with_replacement(columns, 2)
    return df.groupBy(*by).agg(F.array(*(F.sum(weight * a * b) for a, b in pairs)).alias("sums"))


def linear_fit(row: Row | None, features: Sequence[str], ridge: float = 1e-3) -> LinearFit:
    """Least squares from a row of :func:`product_sums`, with slopes shrunk by a share `ridge`.

    A feature that never varies has no slope. Without any rows the prediction is 0.
    """
    size = len(features) + 2
    sums = np.zeros((size, size))
    if row is not None and row["sums"][0]:
        sums[np.triu_indices(size)] = row["sums"]
        sums /= sums[0, 0]
    means = sums[0, 1:]
    spread = np.triu(sums[1:, 1:]) + np.triu(sums[1:, 1:], 1).T - np.outer(means, means)
    within = spread[:-1, :-1] + ridge * np.diag(np.diag(spread)[:-1])
    # Scaled to equal spread, so that no unit of measure decides what counts as constant.
    scale = np.sqrt(np.maximum(np.diag(within), 0))
    scale = np.where(scale > 1e-6 * (1 + np.abs(means[:-1])), scale, np.inf)
    slopes = np.linalg.pinv(within / np.outer(scale, scale)) @ (spread[:-1, -1] / scale) / scale
    return LinearFit(tuple(features), float(means[-1]), means[:-1].tolist(), slopes.tolist())


class LogisticFit(NamedTuple):
    """Coefficients of the intercept and the factors, and their standard errors."""

    coefficients: np.ndarray
    errors: np.ndarray


def logistic_fit(factors: np.ndarray, hits: np.ndarray, totals: np.ndarray) -> LogisticFit | None:
    """Maximum likelihood from the counts of each combination of factors, by Newton steps.

    None when no unique finite maximum exists: factors that depend on each other in the data, or
    ones that separate hits from misses, where the likelihood grows with the coefficients forever.
    """
    x = np.column_stack([np.ones(len(factors)), factors])
    if len(x) < x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
        return None

    def likelihood(b: np.ndarray) -> float:
        return float(hits @ (x @ b) - totals @ np.logaddexp(0, x @ b))

    b = np.zeros(x.shape[1])
    for _ in range(MOST_STEPS):
        p = 1 / (1 + np.exp(-(x @ b)))
        information = x.T @ (x * (totals * p * (1 - p))[:, None])
        if np.linalg.cond(information) > 1e15:
            return None
        step = np.linalg.solve(information, x.T @ (hits - totals * p))
        if np.abs(step).max() < 1e-9:
            return LogisticFit(b, np.sqrt(np.diag(np.linalg.inv(information))))
        before = likelihood(b)
        while likelihood(b + step) < before - 1e-9 * abs(before):
            step /= 2
        b = b + step
    return None
