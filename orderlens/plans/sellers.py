"""Seller performance, revenue concentration and catalog overlap analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, unix_date

from orderlens.functions.exact import to_cents, from_cents, percent
from orderlens.functions.measures import late_pct, mean, total
from orderlens.functions.rules import line_revenue_cents
from orderlens.functions.times import parse_timestamp
from orderlens.operators.components import connected_components
from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import lookup_join
from orderlens.operators.ranking import with_running_sums, with_range_blocks
from orderlens.plans.fact import reads_columns, sold_lines
from orderlens.sources.tables import Tables


def seller_scorecard(tables: Tables) -> DataFrame:
    """Return each seller's volume, revenue, missed shipping deadlines, late rate and mean review score.

    Unlike the fact table, this attributes each line item to its own seller, so a multi-seller order counts for each.
    """
    lines_df = sold_lines(tables, ["handed_over_at", "Is_Late", "review_score"])
    is_late_handover = col("handed_over_at") > parse_timestamp("shipping_limit_date")
    seller_orders_df = lines_df.groupBy(
        "seller_id", "order_id", "Is_Late", "review_score"
    ).agg(
        count("*").alias("lines"),
        F.sum(line_revenue_cents()).alias("cents"),
        count_if(is_late_handover).alias("missed"),
    )
    return group_by_non_null(seller_orders_df, "seller_id").agg(
        count("*").alias("n_orders"),
        F.sum("lines").alias("n_lines"),
        from_cents(F.sum("cents")).alias("revenue"),
        F.sum("missed").alias("n_missed_handovers"),
        late_pct().alias("late_rate_pct"),
        mean("review_score").alias("avg_review"),
    )


@reads_columns("seller_id", "delivered_at", "Is_Late")
def seller_trailing_late_rate(fact: DataFrame, days: int = 30) -> DataFrame:
    """Return the late rate over the trailing `days` per seller and delivery date, to detect declining performance.

    Rows are pre-aggregated by seller and day, so even the largest seller's window partition has at most one row per day.
    """
    deliveries_df = fact.dropna(subset="Is_Late").withColumn(
        "delivery_date", col("delivered_at").cast("date")
    )
    daily_df = group_by_non_null(deliveries_df, "seller_id", "delivery_date").agg(
        count("*").alias("n_delivered"), F.sum("Is_Late").alias("n_late")
    )
    trailing_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - days, 0)
    )
    n_delivered = F.sum("n_delivered").over(trailing_window)
    n_late = F.sum("n_late").over(trailing_window)
    return daily_df.select(
        "seller_id",
        "delivery_date",
        "n_delivered",
        n_delivered.alias(f"n_delivered_{days}d"),
        n_late.alias(f"n_late_{days}d"),
        percent(n_late, n_delivered).alias(f"late_rate_{days}d_pct"),
    )


@reads_columns("seller_id", "Total_Revenue")
def seller_revenue_concentration(fact: DataFrame) -> DataFrame:
    """Rank all sellers by descending revenue, with the cumulative revenue share at each rank."""
    revenue_df = group_by_non_null(fact, "seller_id").agg(
        total(to_cents("Total_Revenue")).alias("cents"), lit(1).alias("sellers")
    )
    sort_keys = (desc("cents"), "seller_id")
    ranked_df = with_running_sums(
        with_range_blocks(revenue_df, "block", *sort_keys),
        ["sellers", "cents"],
        sort_keys,
        "block",
    )
    return ranked_df.select(
        "seller_id",
        from_cents("cents").alias("revenue"),
        col("sellers_through").alias("rank"),
        percent("cents_through", "cents_total").alias("cumulative_share_pct"),
    )


def seller_catalog_groups(items: DataFrame) -> DataFrame:
    """Group sellers into connected components, linked directly or transitively by shared products.

    Each seller of a product gets an edge only to that product's minimum `seller_id`. This yields the same
    components as connecting all pairs, with one edge per offer instead of one per seller pair.
    """
    offers_df = items.select("seller_id", "product_id").dropna().distinct()
    first_sellers_df = offers_df.groupBy("product_id").agg(
        F.min("seller_id").alias("first_seller")
    )
    edges_df = lookup_join(offers_df, first_sellers_df, "product_id", "inner")
    components_df = connected_components(
        edges_df, "seller_id", "first_seller"
    ).withColumnRenamed("node", "seller_id")
    sellers_df = items.select("seller_id").dropna().distinct()
    return sellers_df.join(components_df, "seller_id", "left").select(
        "seller_id",
        coalesce("component", "seller_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
