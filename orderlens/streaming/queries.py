"""Streaming query entry points, each taking a Spark session and a directory of marketplace Parquet tables.

Each query reads its source table's files as a stream, writes to a new directory under `spark.checkpoint.dir`,
and returns the result once all available input has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import ParquetTables, parquet_path
from orderlens.storage.scratch import new_scratch_path
from orderlens.streaming import orders, reviews
from orderlens.streaming.feeds import read_parquet_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, parquet_path(data_dir, table), table)


def _estimate_state_partitions(spark: SparkSession, data_dir: str, *tables: str) -> int:
    """Return the largest input partition count among the tables, so state partitioning scales with the data."""
    return max(
        1,
        *(
            ParquetTables(spark, data_dir)[name].rdd.getNumPartitions()
            for name in tables
        )
    )


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales with their delivery metrics."""
    orders_stream = _read_table_stream(spark, data_dir, "market_orders")
    intake_table = orders.order_intake(
        orders_stream, new_scratch_path(spark, "order-intake")
    )
    return intake_table.catch_up(
        _estimate_state_partitions(spark, data_dir, "market_orders")
    )


def stream_daily_order_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, cancellations, late deliveries and approval anomalies per purchase date."""
    orders_stream = _read_table_stream(spark, data_dir, "market_orders")
    return orders.daily_order_health(
        orders_stream, new_scratch_path(spark, "daily-order-health")
    ).catch_up()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the update stream."""
    updates_stream = _read_table_stream(spark, data_dir, "order_updates")
    return orders.order_state(
        updates_stream, new_scratch_path(spark, "order-state")
    ).catch_up()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item counts and revenue by purchase month and category."""
    items_stream = _read_table_stream(spark, data_dir, "order_items")
    open_tables = partial(ParquetTables, spark, data_dir)
    return orders.category_revenue(
        items_stream, open_tables, new_scratch_path(spark, "category-revenue")
    ).catch_up()


def stream_satisfaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count satisfied and dissatisfied orders per month, based on each order's latest review."""
    reviews_stream = _read_table_stream(spark, data_dir, "order_reviews")
    return reviews.compute_satisfaction_distribution(
        reviews.latest_reviews(
            reviews_stream, new_scratch_path(spark, "latest-reviews")
        ).catch_up()
    )


def stream_late_order_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each negative review of a late delivery."""
    streams = _read_table_stream(spark, data_dir, "market_orders"), _read_table_stream(
        spark, data_dir, "order_reviews"
    )
    alerts_table = reviews.late_order_complaints(
        *streams, new_scratch_path(spark, "late-order-complaints")
    )
    return alerts_table.catch_up(
        _estimate_state_partitions(spark, data_dir, "market_orders", "order_reviews")
    )
