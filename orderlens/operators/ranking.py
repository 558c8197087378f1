"""Rankings and running sums that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from orderlens.functions.columns import ColumnOrName, as_column
from orderlens.storage.scratch import checkpoint


def with_rank(small_df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based row number as `rank`. Intended for small DataFrames only."""
    return small_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each partition emits only its local top `k`."""
    return with_rank(df.orderBy(*order_by).limit(k), *order_by)


def top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def lag_if_consecutive(value: ColumnOrName, step: str, *keys: str) -> Column:
    """Return `value` from the row whose integer `step` is exactly one less, or null after a gap."""
    return first(value).over(
        Window.partitionBy(*keys).orderBy(step).rangeBetween(-1, -1)
    )


def with_range_blocks(
    df: DataFrame, block_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Range-partition rows into similarly sized blocks for `with_running_sums`, with the block id in `block_col`.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(block_col, spark_partition_id())
    )


def with_adjacent_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    block_col: str,
    step: int,
) -> DataFrame:
    """Add the lag (`step` -1) or lead (`step` 1) of a non-null `value` to the output of `with_range_blocks`.

    Each block is sorted independently, and only its boundary value is passed to the adjacent block.
    """
    boundary = (min_by if step > 0 else max_by)(value, struct(*order_by)).alias("_edge")
    adjacent_boundary = lead("_edge", step).over(Window.orderBy(block_col))
    boundaries_df = (
        df.groupBy(block_col)
        .agg(boundary)
        .select(block_col, adjacent_boundary.alias(output_col))
    )
    adjacent_in_block = lead(value, step).over(
        Window.partitionBy(block_col).orderBy(*order_by)
    )
    return df.join(boundaries_df, block_col).withColumn(
        output_col, coalesce(adjacent_in_block, output_col)
    )


def with_running_sums(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: ColumnOrName,
    keys: Sequence[str] = (),
    block_filter: Column | None = None,
    file_splits: bool = False,
) -> DataFrame:
    """Add the inclusive running sum `<col>_through` and the total `<col>_total` per key, for each of `sum_cols`.

    `block` splits the sort order into contiguous ranges, so it must be non-decreasing along `order_by`. Only the
    block totals are accumulated centrally; the rows are sorted within each block, in parallel.

    `block_filter` is a predicate on `<col>_total` and `<col>_before`, the sum over all preceding blocks. Blocks
    that fail it are pruned before sorting.

    Set `file_splits` when `df` comes directly from a file scan and each block is one input split. Splits are few
    enough to broadcast their totals but too few to hash-partition evenly, so the scan's partitioning is preserved.
    """
    blocks_df = df.withColumn(
        "_block", struct(*keys, as_column(block).alias("_position"))
    )
    key_window = Window.partitionBy(*(col("_block")[key] for key in keys))
    preceding_window = key_window.orderBy("_block._position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks_df.groupBy("_block")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_block",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_before"
                )
                for name in sum_cols
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sum_cols),
        )
    )
    if file_splits:
        joined = blocks_df.withColumn("_task", spark_partition_id()).join(
            broadcast(offsets), "_block"
        )
        joined = joined.repartitionById(max(df.rdd.getNumPartitions(), 1), "_task")
        partition_cols = ["_task", "_block"]
    else:
        joined = blocks_df.join(offsets, "_block")
        partition_cols = ["_block"]
    if block_filter is not None:
        joined = joined.filter(block_filter)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{name}_through": col(f"{name}_before") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return joined.withColumns(sums).drop(
        *partition_cols, *(f"{name}_before" for name in sum_cols)
    )
