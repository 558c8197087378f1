"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from fractions import Fraction
from statistics import mean, pvariance

import numpy as np


def clip(values: list[int]) -> tuple[list[int], int]:
    """Apply 3-sigma clipping until convergence. Return the inliers and the number of passes that removed values."""
    n_passes = 0
    while True:
        exact_values = [Fraction(value) for value in values]
        mean_value, variance = mean(exact_values), pvariance(exact_values)
        inliers = [
            value for value in values if (value - mean_value) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(values):
            return inliers, n_passes
        values, n_passes = inliers, n_passes + 1


def fit_ridge_effects(
    rows: list[tuple], factors: tuple[str, str], penalty: float
) -> dict[tuple[str, str], float]:
    """Fit a ridge regression to (label, label, value) rows using the full design matrix.

    Return the global mean plus the fitted effect for each factor level.
    """
    terms = sorted({term for row in rows for term in zip(factors, row)})
    term_to_column = {term: column for column, term in enumerate(terms)}
    design = np.zeros((len(rows), len(terms)))
    for index, row in enumerate(rows):
        design[index, [term_to_column[term] for term in zip(factors, row)]] = 1
    values = np.array([row[-1] for row in rows], dtype=float)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(terms)),
        design.T @ (values - values.mean()),
    )
    return dict(zip(terms, (values.mean() + effects).tolist()))
