"""Join and union helpers that keep partitions balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 2**31 - 1


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning key from the query planner without changing the rows or partitions."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join from `df` to an aggregate with one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from
    a shuffle and no downstream operator relies on the partitioning. A plain join would reuse the aggregate's
    partitioning and leave the hot key in one task, so the partitioning is hidden before and after the join.
    Spark still broadcasts the aggregate if its runtime size is small enough.

    Rows sharing a key must be distinct, e.g. by having a unique ID. If duplicates are possible, use `skew.skew_join`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return hide_partitioning(df.join(hide_partitioning(lookup_df), join_keys, how))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. The inputs are computed in parallel."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
