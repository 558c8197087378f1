"""Clean the orders and derive the row-level columns that require no joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, quarter, weekofyear, year

from orderlens.functions.rules import is_late, is_canceled_or_unavailable, speed_bucket
from orderlens.functions.times import elapsed_days, month_name, parse_timestamp
from orderlens.sources.schemas import FACT_COLUMNS, SOURCE_SCHEMAS

ORDER_COLUMNS = tuple(SOURCE_SCHEMAS["market_orders"])

# Maps each parsed timestamp column to its source string column.
ORDER_TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "handed_over_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "promised_at": "order_estimated_delivery_date",
}

# The leading columns of the fact table, which depend only on the orders table.
KPI_COLUMNS = FACT_COLUMNS[: FACT_COLUMNS.index("Total_Revenue")]


def filter_sales(orders: DataFrame) -> DataFrame:
    """Filter out canceled and unavailable orders."""
    return orders.filter(~is_canceled_or_unavailable("order_status"))


def with_parsed_timestamps(orders: DataFrame) -> DataFrame:
    """Add the five `ORDER_TIMES` timestamp columns. Unparseable values become null."""
    return orders.withColumns(
        {
            name: parse_timestamp(source_column)
            for name, source_column in ORDER_TIMES.items()
        }
    )


def with_measures(orders: DataFrame) -> DataFrame:
    """Add the parsed timestamps, purchase calendar fields and delivery measures.

    Two columns have legacy names: `Days_To_Ship` ends at payment approval, and `Days_In_Transit` runs from
    approval to carrier handover. Negative durations are kept so that the audit can detect them.
    """
    delivery_days = elapsed_days("purchased_at", "delivered_at")
    return with_parsed_timestamps(orders).withColumns(
        {
            "Purchase_Year": year("purchased_at"),
            "Purchase_Month_Num": month("purchased_at"),
            "Purchase_Month_Name": month_name("purchased_at"),
            "Purchase_Quarter": quarter("purchased_at"),
            "Purchase_Week": weekofyear("purchased_at"),
            "Days_To_Ship": elapsed_days("purchased_at", "approved_at"),
            "Days_In_Transit": elapsed_days("approved_at", "handed_over_at"),
            "Total_Delivery_Days": delivery_days,
            "Is_Late": is_late("delivered_at", "promised_at"),
            "Days_Early_Or_Late": elapsed_days("delivered_at", "promised_at"),
            "Delivery_Speed_Bucket": speed_bucket(delivery_days),
        }
    )


def order_kpis(orders: DataFrame) -> DataFrame:
    """Return the calendar fields and delivery measures for every sale, including duplicates. Requires no shuffle."""
    return with_measures(filter_sales(orders)).select(*KPI_COLUMNS)
