"""Change data capture (CDC) transformations that apply order updates to the orders and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from orderlens.operators.joins import union_by_name
from orderlens.operators.ranking import (
    with_running_sums,
    with_adjacent_value,
    with_range_blocks,
)
from orderlens.operators.sparse import SparseJoin
from orderlens.plans.fact import order_fact
from orderlens.plans.orders import ORDER_COLUMNS
from orderlens.sources.tables import Tables, override_tables
from orderlens.storage.scratch import checkpoint

# Sources that scale with order volume, grouped by their join key to the orders table.
_PER_ORDER_SOURCES = {
    "order_id": ("order_items", "order_reviews", "order_payments"),
    "customer_id": ("market_customers",),
}


def latest_versions(updates: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest update for each order, ranked by `updated_at`, then `update_id`, then `tie_breakers`."""
    version = struct(*(name for name in updates.columns if name != "order_id"))
    latest_version = max_by(version, struct("updated_at", "update_id", *tie_breakers))
    return (
        updates.groupBy("order_id")
        .agg(latest_version.alias("version"))
        .select("order_id", "version.*")
    )


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the exported orders with the latest version of each updated order upserted."""
    latest_df = latest_versions(updates).select(*ORDER_COLUMNS)
    return (
        SparseJoin.to_keys(updates, "order_id").unmatched(orders).unionByName(latest_df)
    )


def build_incremental_fact(tables: Tables, orders: DataFrame) -> DataFrame:
    """Build fact rows for a persisted subset of orders, filtering the large sources to them before aggregation."""
    filtered_sources = {}
    for join_key, table_names in _PER_ORDER_SOURCES.items():
        key_filter = SparseJoin.to_keys(orders, join_key)
        filtered_sources |= {
            name: key_filter.matched(tables[name]) for name in table_names
        }
    return order_fact(override_tables(tables, market_orders=orders, **filtered_sources))


def version_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with versions numbered from 1 and valid from `valid_from` up to `valid_to`.

    The exported row has a null `valid_from` and the current version has a null `valid_to`. Updates with the same
    timestamp are deduplicated to the highest `update_id`, and no-op updates do not create a version. Rows are
    range-partitioned into equal-sized blocks, so an order with very many versions is spread across several tasks.
    """
    state = struct(*ORDER_COLUMNS)
    by_timestamp = union_by_name([orders, updates]).groupBy(
        "order_id", col("updated_at").alias("valid_from")
    )
    sort_keys = ("order_id", "valid_from")
    versions_df = with_range_blocks(
        by_timestamp.agg(max_by(state, struct("update_id")).alias("state")),
        "block",
        *sort_keys,
    )
    with_previous_df = with_adjacent_value(
        versions_df, "before", col("state"), sort_keys, "block", step=-1
    )
    changes_df = checkpoint(
        with_previous_df.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )

    with_next_df = with_adjacent_value(
        changes_df, "after", struct(*sort_keys), sort_keys, "block", step=1
    )
    numbered_df = with_running_sums(
        with_next_df.withColumn("one", lit(1)),
        ["one"],
        ["valid_from"],
        "block",
        ["order_id"],
    )
    valid_to = when(col("after.order_id") == col("order_id"), col("after.valid_from"))
    return numbered_df.select(
        "order_id",
        col("one_through").cast("int").alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *(f"state.{name}" for name in ORDER_COLUMNS if name != "order_id"),
    )


def order_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count updated orders by transition from exported status to latest status, for review before a merge.

    `is_new` distinguishes orders missing from the export from existing orders with a null status.
    """
    latest_df = latest_versions(updates).select(
        "order_id", col("order_status").alias("to_status")
    )
    exported_df = orders.groupBy("order_id").agg(
        F.max("order_status").alias("from_status"), lit(False).alias("is_new")
    )
    return (
        latest_df.join(exported_df, "order_id", "left")
        .fillna(True, "is_new")
        .groupBy("is_new", "from_status", "to_status")
        .agg(count("*").alias("n_orders"))
    )
