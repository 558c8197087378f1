"""Least-squares regression that aggregates in Spark and collects only model-sized vectors to the driver."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderlens.functions.measures import WIDE_INTEGER
from orderlens.operators.joins import lookup_join
from orderlens.storage.scratch import checkpoint


@dataclass(frozen=True)
class LinearFit:
    """A fitted model. `coefficients` is the intercept, then one slope per feature, or `None` if not unique."""

    coefficients: list[Fraction] | None
    n_rows: int


def _solve_exactly(augmented: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations by Gauss-Jordan elimination. Return `None` on a zero pivot (a singular system)."""
    for index in range(len(augmented)):
        pivot = augmented[index][index]
        if pivot == 0:
            return None
        pivot_row = [entry / pivot for entry in augmented[index]]
        augmented = [
            [entry - row[index] * coeff for entry, coeff in zip(row, pivot_row)]
            for row in augmented
        ]
        augmented[index] = pivot_row
    return [row[-1] for row in augmented]


def fit_least_squares(
    df: DataFrame, target: Column, features: Sequence[Column]
) -> LinearFit:
    """Fit ordinary least squares on non-null integer columns in a single pass.

    The normal equations are aggregated and solved in exact arithmetic, so collinear features are detected and the
    result is independent of row order.
    """
    terms = [term.cast(WIDE_INTEGER) for term in (lit(1), *features, target)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = dict(
        zip(pairs, df.agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first())
    )
    equations = [
        [Fraction(sums[min(i, j), max(i, j)] or 0) for j in range(len(terms))]
        for i in range(len(terms) - 1)
    ]
    return LinearFit(_solve_exactly(equations), n_rows=int(equations[0][0]))


def fit_lines(points: DataFrame, group_col: str) -> DataFrame:
    """Fit a least-squares line per group and return its `n`, `intercept`, `slope` and `rmse`.

    Each row of `points` summarizes `n` observations at `x`, with mean `y` and population variance `y_variance`.
    Groups with fewer than three distinct `x` values get a null fit, since any two points fit perfectly. A second
    pass over the residuals refines the initial fit, avoiding catastrophic cancellation in the sums of squares.
    """
    n, x, y = col("n"), col("x"), col("y")

    def weighted_avg(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    initial_slope = try_divide(
        weighted_avg(x * y) - weighted_avg(x) * weighted_avg(y),
        weighted_avg(x * x) - weighted_avg(x) ** 2,
    )
    initial_fit = points.groupBy(group_col).agg(
        weighted_avg(x).alias("mean_x"),
        weighted_avg(y).alias("mean_y"),
        coalesce(initial_slope, lit(0.0)).alias("rough_slope"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )

    centered_x = x - col("mean_x")
    residual = y - col("mean_y") - col("rough_slope") * centered_x
    correction = try_divide(
        weighted_avg(centered_x * residual), weighted_avg(centered_x**2)
    )
    slope = F.max("rough_slope") + correction
    mse = weighted_avg(residual**2 + col("y_variance")) - correction * weighted_avg(
        centered_x * residual
    )
    has_enough_points = bool_or((x > col("min_x")) & (x < col("max_x")))
    return (
        lookup_join(points, initial_fit, group_col, "inner")
        .groupBy(group_col)
        .agg(
            F.sum(n).alias("n"),
            when(has_enough_points, F.max("mean_y") - slope * F.max("mean_x")).alias(
                "intercept"
            ),
            when(has_enough_points, slope).alias("slope"),
            when(has_enough_points, sqrt(F.abs(mse))).alias("rmse"),
        )
    )


def _conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system from its matrix-vector product `multiply`, preconditioned by `diagonal`."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    rho = residual @ direction
    while np.linalg.norm(residual) > tolerance:
        matvec = multiply(direction)
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        rho_prev = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / rho_prev * direction
    return solution


def fit_two_way_effects(
    df: DataFrame,
    value_col: str,
    unit_col: str,
    level_col: str,
    penalty: float,
    max_error: float = 1e-6,
) -> DataFrame:
    """Fit the model value = mean + unit effect + level effect, with a ridge penalty.

    Returns `factor` (the name of the unit or level column), `id`, `n_rows` and `adjusted` (the mean plus the
    effect, accurate to `max_error`). The three input columns must be non-null, and `penalty` must be positive.

    Units, such as sellers, can have any cardinality and are never collected to the driver. Levels, such as
    regions, must have low cardinality. Given the level effects, each unit effect depends only on that unit's rows,
    which leaves one equation per level. Conjugate gradient solves these in a few passes over one row per unit.
    """
    spark = df.sparkSession
    cells = df.groupBy(unit_col, level_col).agg(
        count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    units = checkpoint(
        cells.groupBy(unit_col).agg(
            collect_list(struct(level_col, "n", "sum")).alias("cells"),
            F.sum("n").alias("unit_n"),
            F.sum("sum").alias("unit_sum"),
        )
    )
    levels = (
        units.select(inline("cells"))
        .groupBy(level_col)
        .agg(F.sum("n"), F.sum("sum"))
        .toArrow()
    )
    level_names, counts, sums = (column.to_numpy() for column in levels.columns)
    mean = float(sums.sum() / max(counts.sum(), 1))

    def sum_level_effects(level_effects: np.ndarray) -> Column:
        effect_by_level = from_json(
            lit(json.dumps(dict(zip(level_names, level_effects)))), "map<string,double>"
        )
        return aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + cell["n"] * effect_by_level[cell[level_col]],
        )

    def estimate_unit_effect(residual: Column) -> Column:
        return residual / (col("unit_n") + penalty)

    def sum_unit_effects(residual: Column) -> np.ndarray:
        effects = units.withColumn("effect", estimate_unit_effect(residual)).select(
            "effect", inline("cells")
        )
        sum_by_level = dict(
            effects.groupBy(level_col).agg(F.sum(col("n") * col("effect"))).collect()
        )
        return np.array([sum_by_level[name] for name in level_names])

    centered_sum = col("unit_sum") - col("unit_n") * mean
    level_effects = _conjugate_gradient(
        multiply=lambda effects: (counts + penalty) * effects
        - sum_unit_effects(sum_level_effects(effects)),
        target=sums - counts * mean - sum_unit_effects(centered_sum),
        diagonal=counts + penalty,
        tolerance=max_error * penalty,
    )

    adjusted_units = units.select(
        lit(unit_col).alias("factor"),
        col(unit_col).alias("id"),
        col("unit_n").alias("n_rows"),
        (
            mean + estimate_unit_effect(centered_sum - sum_level_effects(level_effects))
        ).alias("adjusted"),
    )
    adjusted_levels = pa.table(
        {"id": levels[level_col], "n_rows": counts, "adjusted": mean + level_effects}
    )
    return adjusted_units.unionByName(
        spark.createDataFrame(adjusted_levels).withColumn("factor", lit(level_col))
    )
