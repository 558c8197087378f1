"""Sigma clipping: iteratively remove each group's outliers until convergence.

A group's remaining values always form an interval. Each Spark job aggregates that interval into bins, narrow
near the endpoints and wide in the middle, and clipping passes then drop whole bins. One job can therefore run
many passes for a group, continuing until a clipping bound falls between two values in the same bin.
"""

import sys
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, log1p

from orderlens.functions.measures import WIDE_INTEGER
from orderlens.operators.joins import lookup_join, union_by_name
from orderlens.storage.scratch import Workspace, checkpoint

# A bin's width is its distance from the nearest endpoint divided by this value. This gives fewer than
# 80,000 bins per group regardless of row count, even over the full range of a long.
RESOLUTION = 1024

_STATE_COLUMNS = ("n_rows", "n_passes", "n_kept", "sum", "low", "high")

# Pickle `_clip_group` by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _aggregate_bins(
    value_counts: DataFrame, intervals: DataFrame, resolution: int
) -> DataFrame:
    """Bin each group's interval and compute `n`, `sum`, sum of `squares`, `min` and `max` per bin."""
    value, weight = col("value"), col("weight")
    low_distance = value - col("low")
    high_distance = col("high") - value
    bin_index = floor(
        log1p(least(low_distance, high_distance) / resolution) * resolution
    )
    return (
        lookup_join(value_counts, intervals, "group", "inner")
        .filter((low_distance >= 0) & (high_distance >= 0))
        .groupBy(
            "group",
            "n_rows",
            "n_passes",
            (low_distance < high_distance).alias("lower_half"),
            bin_index.alias("depth"),
        )
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * value).alias("sum"),
            F.sum((weight * value).cast(WIDE_INTEGER) * value).alias("squares"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )


def _clip_group(group_bins: pa.Table, sigmas: int) -> pa.Table:
    """Clip one group until it converges or a bound splits a bin.

    Integer arithmetic ensures that values exactly on a bound are kept.
    """
    bins = sorted(group_bins.to_pylist(), key=lambda b: b["min"])
    n_rows = bins[0]["n_rows"]
    n_passes = bins[0]["n_passes"]
    while True:
        n, total, sum_squares = (
            sum(int(b[moment]) for b in bins) for moment in ("n", "sum", "squares")
        )
        scaled_margin = isqrt(sigmas**2 * (n * sum_squares - total**2))
        low, high = -((scaled_margin - total) // n), (total + scaled_margin) // n
        converged = low <= bins[0]["min"] and bins[-1]["max"] <= high
        if converged:
            break
        n_passes += 1
        bins = [b for b in bins if low <= b["max"] and b["min"] <= high]
        if bins[0]["min"] < low or high < bins[-1]["max"]:
            break
    state = (
        n_rows,
        n_passes,
        n,
        total,
        max(low, bins[0]["min"]),
        min(high, bins[-1]["max"]),
    )
    columns = {name: [value] for name, value in zip(_STATE_COLUMNS, state)}
    return pa.table(
        {"group": group_bins["group"][:1], **columns, "settled": [converged]}
    )


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value: Column,
    sigmas: int = 3,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Sigma-clip the integer column `value` within each non-null group until convergence.

    Each pass removes values strictly more than `sigmas` population standard deviations from the current mean.
    Returns one row per group with the initial `n_rows`, the `n_passes` that removed values, and `n_kept`, `sum`,
    `min` and `max` of the remaining values. The input is scanned once, and the result is exact at any `resolution`.
    """
    values = df.select(
        col(group_col).alias("group"), value.cast("long").alias("value")
    ).dropna()
    state_fields = ", ".join(f"{name} long" for name in _STATE_COLUMNS)
    state_schema = (
        f"group {dict(values.dtypes)['group']}, {state_fields}, settled boolean"
    )

    with Workspace(df.sparkSession, "clipping") as workspace:
        value_counts = workspace.save(
            values.groupBy("group", "value").agg(F.count("*").alias("weight")), "counts"
        )
        pending_df = value_counts.groupBy("group").agg(
            F.sum("weight").alias("n_rows"),
            lit(0).alias("n_passes"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        converged_dfs = []
        for iteration in count():
            bins = _aggregate_bins(value_counts, pending_df, resolution).groupBy(
                "group"
            )
            states = workspace.save(
                bins.applyInArrow(
                    lambda table: _clip_group(table, sigmas), state_schema
                ),
                str(iteration),
            )
            converged_dfs.append(states.filter("settled").drop("settled"))
            pending_df = states.filter("not settled")
            if pending_df.isEmpty():
                break
        return checkpoint(
            union_by_name(converged_dfs).withColumnsRenamed(
                {"group": group_col, "low": "min", "high": "max"}
            )
        )
