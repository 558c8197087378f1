"""Approximate aggregates from fixed-size, mergeable sketches, for when an exact result is not worth the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from orderlens.functions.measures import total
from orderlens.functions.times import month_label
from orderlens.operators.grouping import group_by_non_null, with_null_row
from orderlens.plans.audit import REVENUE_OUTLIER_QUANTILE
from orderlens.plans.dashboard import ALL
from orderlens.plans.fact import PURCHASE_MONTH_COLUMNS, purchase_month, reads_columns
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.storage.scratch import checkpoint_as_table

# Limits the rank error of an approximate quantile to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers, for a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

ESTIMATED_MEASURES = ("Total_Revenue", "Total_Delivery_Days", "Days_To_Ship")


@reads_columns(*ESTIMATED_MEASURES)
def approx_numeric_quantiles(
    table: DataFrame,
    columns: Sequence[str] = ESTIMATED_MEASURES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of several columns in a single pass. Each estimate is a value present in the data."""

    def build_sketch(name: str) -> Column:
        estimates = percentile_approx(
            col(name).cast("double"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            estimates.alias("estimates"),
        )

    return (
        table.agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .select(
            "column_name",
            "percentile",
            "n",
            get("estimates", "index").alias("estimate"),
        )
    )


@reads_columns(CATEGORY_COLUMN, "Total_Revenue")
def approx_category_outliers(
    fact: DataFrame, q: float = REVENUE_OUTLIER_QUANTILE
) -> DataFrame:
    """Estimate a revenue outlier threshold per category and compute the exact number of orders above it.

    Sketch results depend on merge order, so the thresholds are checkpointed to ensure that a retried task
    uses the same values as every other task.
    """
    threshold = percentile_approx("Total_Revenue", q, QUANTILE_ACCURACY).alias(
        "threshold"
    )
    thresholds = checkpoint_as_table(
        group_by_non_null(fact, CATEGORY_COLUMN).agg(threshold)
    )
    return (
        fact.join(thresholds, CATEGORY_COLUMN)
        .groupBy(CATEGORY_COLUMN)
        .agg(
            count("*").alias("n_orders"),
            F.max("threshold").alias("threshold"),
            count_if(col("Total_Revenue") > col("threshold")).alias("n_outliers"),
        )
    )


@reads_columns("customer_state", "customer_unique_id", *PURCHASE_MONTH_COLUMNS)
def approx_distinct_buyers(fact: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers by state and month, with subtotals.

    Subtotals merge the per-group sketches, so each buyer counts once per subtotal and the orders are scanned once.
    """
    group_keys = ["customer_state", "month"]
    orders_with_buyer = fact.withColumn("month", purchase_month()).dropna(
        subset="customer_unique_id"
    )
    # Hash the IDs first, because the sketch would otherwise ignore empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_unique_id"), DISTINCT_PRECISION)
    per_group = group_by_non_null(orders_with_buyer, *group_keys).agg(
        count("*").alias("orders"), buyer_sketch.alias("buyers")
    )
    is_grand_total = (grouping("customer_state") == 1) & (grouping("month") == 1)
    return (
        with_null_row(per_group)
        .cube(*group_keys)
        .agg(
            is_grand_total.alias("is_grand_total"),
            total("orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .filter((col("n_orders") > 0) | col("is_grand_total"))
        .select(
            "customer_state",
            month_label("month").alias("Period"),
            "n_orders",
            "approx_buyers",
        )
        .fillna(ALL)
    )


def approx_heavy_keys(
    table: DataFrame,
    columns: Sequence[str] = ("seller_id", "product_id"),
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find the hot keys in `columns` that would skew a join, and estimate their row counts.

    Every value with at least `min_share` of a column's non-null rows is reported, and none more than `max_error`
    below that share. The counts have the same error bound. Each partition emits one frequent-items sketch,
    regardless of cardinality.
    """
    share_threshold = min_share - max_error / 2
    # The sketch's error is below 3.5 / max_items_tracked, so this keeps it under half of `max_error`.
    max_items_tracked = math.ceil(8 / max_error)

    def build_sketch(name: str) -> Column:
        top_items = call_function(
            "approx_top_k",
            col(name),
            lit(math.ceil(1 / share_threshold) + 1),
            lit(max_items_tracked),
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            top_items.alias("frequent"),
        )

    return (
        table.agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .select("column_name", "n", inline("frequent").alias("id", "approx_lines"))
        .filter(
            col("id").isNotNull() & (col("approx_lines") >= col("n") * share_threshold)
        )
        .drop("n")
    )
