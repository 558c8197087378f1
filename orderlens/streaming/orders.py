"""Streaming tables built from the order, order update and line item feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderlens.functions.columns import alias_columns
from orderlens.functions.exact import from_cents
from orderlens.functions.measures import total
from orderlens.functions.rules import (
    SLOW_SHIP_DAYS,
    is_canceled_or_unavailable,
    line_revenue_cents,
)
from orderlens.functions.times import month_label
from orderlens.operators.grouping import filter_not_null
from orderlens.operators.joins import union_by_name
from orderlens.operators.skew import filter_by_keys, skew_join
from orderlens.plans.fact import purchase_month, with_product
from orderlens.plans.orders import order_kpis, with_measures
from orderlens.plans.updates import latest_versions
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import Tables, override_tables
from orderlens.storage.scratch import checkpoint
from orderlens.streaming.feeds import deduplicate_stream
from orderlens.streaming.live_tables import AppendOnlyTable, UpsertTable


def order_intake(orders: DataFrame, folder: str) -> AppendOnlyTable:
    """Build a table of sales with delivery metrics, deduplicated by order ID however late the duplicates arrive."""
    return AppendOnlyTable(deduplicate_stream(order_kpis(orders), ["order_id"]), folder)


def order_state(updates: DataFrame, folder: str) -> UpsertTable:
    """Build a table of the latest version of each order, handling duplicate and out-of-order updates."""
    return UpsertTable(updates, folder, merge=latest_versions)


def _compute_health_flags(orders: DataFrame) -> DataFrame:
    is_removed = is_canceled_or_unavailable("order_status")
    days_to_ship = col("Days_To_Ship")
    flags = {
        "n_rows": lit(True),
        "n_removed": is_removed,
        "n_late": ~is_removed & (col("Is_Late") == 1),
        "n_negative_ship": ~is_removed & (days_to_ship < 0),
        "n_slow_ship": ~is_removed & (days_to_ship > SLOW_SHIP_DAYS),
    }
    flag_columns = alias_columns(
        {name: flag.cast("long") for name, flag in flags.items()}
    )
    return with_measures(orders).select(
        col("purchased_at").cast("date").alias("purchase_date"), *flag_columns
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    count_columns = [name for name in counts.columns if name != "purchase_date"]
    return counts.groupBy("purchase_date").agg(
        *(total(name).alias(name) for name in count_columns)
    )


def daily_order_health(orders: DataFrame, folder: str) -> UpsertTable:
    """Build a table of order health counts per purchase date.

    It counts all rows, canceled or unavailable orders and, among the rest, late deliveries and negative or slow
    shipping times. Late-arriving rows count towards their purchase date. The table is small, so every batch writes
    a full snapshot.
    """
    return UpsertTable(
        orders,
        folder,
        merge=_sum_daily_counts,
        prepare=_compute_health_flags,
        snapshot_every=1,
    )


def _sum_line_totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("cents").alias("cents")
    )


def _to_pending_lines(items: DataFrame) -> DataFrame:
    lines = items.withColumns({"n_lines": lit(1), "cents": line_revenue_cents()})
    pending_lines = _sum_line_totals(
        filter_not_null(lines, "order_id", "product_id"), "order_id", "product_id"
    )
    return pending_lines.withColumns(
        dict.fromkeys(("Period", CATEGORY_COLUMN), lit(None).cast("string"))
    )


def _resolve_pending_lines(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add pending line items with a matching order and product to the totals, and drop those that are not sales."""
    pending_lines = checkpoint(
        _sum_line_totals(filter_not_null(rows, "order_id"), "order_id", "product_id")
    )
    (orders,) = filter_by_keys(
        [tables["market_orders"]], pending_lines.select("order_id").distinct()
    )
    (products,) = filter_by_keys(
        [tables["products"]], pending_lines.select("product_id").distinct()
    )
    sale_month = when(~is_canceled_or_unavailable("order_status"), purchase_month())
    order_months = (
        with_measures(orders)
        .groupBy("order_id")
        .agg(F.max(sale_month).alias("month"), lit(True).alias("found"))
    )
    enriched_lines = checkpoint(
        with_product(
            override_tables(tables, products=products),
            skew_join(pending_lines, order_months, "order_id"),
        )
    )

    is_sale = col("month").isNotNull()
    unmatched_lines = enriched_lines.filter(
        col("found").isNull() | (is_sale & col(CATEGORY_COLUMN).isNull())
    )
    matched_lines = filter_not_null(
        enriched_lines.withColumn("Period", month_label("month")),
        "Period",
        CATEGORY_COLUMN,
    )
    totals = _sum_line_totals(
        union_by_name([filter_not_null(rows, "Period"), matched_lines]),
        "Period",
        CATEGORY_COLUMN,
    )
    return union_by_name([totals, unmatched_lines.select(*pending_lines.columns)])


def _select_revenue_totals(rows: DataFrame) -> DataFrame:
    return filter_not_null(rows, "Period").select(
        "Period", CATEGORY_COLUMN, "n_lines", from_cents("cents").alias("revenue")
    )


def category_revenue(
    items: DataFrame, open_tables: Callable[[], Tables], folder: str
) -> UpsertTable:
    """Build a table of line item counts and revenue per purchase month and category.

    Orders and products are reloaded from `open_tables()` for each batch and filtered to its join keys before any
    shuffle. A line item whose order or product has not arrived yet stays pending in the table, hidden from readers,
    and is retried with every later batch.
    """
    return UpsertTable(
        items,
        folder,
        merge=lambda rows: _resolve_pending_lines(rows, open_tables()),
        prepare=_to_pending_lines,
        present=_select_revenue_totals,
        snapshot_every=1,
    )
