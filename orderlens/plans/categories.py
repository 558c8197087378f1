"""Sales, risk and market basket analyses by category and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from orderlens.functions.exact import to_cents, from_cents, percent, ratio
from orderlens.functions.measures import mean, total, sum_money
from orderlens.functions.rules import CANCELED, UNAVAILABLE, line_revenue_cents
from orderlens.operators.cooccurrence import find_frequent_pairs
from orderlens.operators.joins import lookup_join, union_by_name
from orderlens.operators.ranking import top_k_per_group
from orderlens.plans.fact import (
    enrich_orders,
    order_fact,
    reads_columns,
    sold_lines,
    with_product,
)
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import checkpoint


@reads_columns(CATEGORY_COLUMN, "Total_Revenue", "review_score", "Is_Late")
def category_risk_scorecard(fact: DataFrame) -> DataFrame:
    """Return revenue, mean review and late rate per category. `Late_Index` is that rate divided by the overall rate."""
    categories = fact.groupBy(CATEGORY_COLUMN).agg(
        count("*").alias("Order_Count"),
        sum_money("Total_Revenue").alias("Total_Revenue"),
        mean("review_score").alias("Avg_Review"),
        F.sum("Is_Late").alias("late"),
        count("Is_Late").alias("timed"),
    )
    global_window = Window.partitionBy()
    late_rate = percent("late", "timed")
    overall_rate = percent(
        F.sum("late").over(global_window), F.sum("timed").over(global_window)
    )
    scorecard = categories.withColumns(
        {"Late_Rate_Pct": late_rate, "Late_Index": ratio(late_rate, overall_rate)}
    )
    return scorecard.dropna(subset=CATEGORY_COLUMN).drop("late", "timed")


def cancellation_rate_by_category(tables: Tables) -> DataFrame:
    """Return the percentage of canceled or unavailable orders per category. The fact table excludes these orders.

    The unknown category is included, since most unavailable orders have no line items.
    """
    orders = enrich_orders(
        tables, tables["market_orders"], ["order_status", CATEGORY_COLUMN]
    )
    counts = orders.groupBy(CATEGORY_COLUMN).agg(
        count("*").alias("Order_Count"),
        count_if(col("order_status") == CANCELED).alias("Canceled_Count"),
        count_if(col("order_status") == UNAVAILABLE).alias("Unavailable_Count"),
    )
    n_unfulfilled = col("Canceled_Count") + col("Unavailable_Count")
    return counts.withColumn(
        "Cancel_Rate_Pct", percent(n_unfulfilled, "Order_Count", digits=2)
    )


def category_revenue_attribution(tables: Tables) -> DataFrame:
    """Compare category revenue when whole orders are attributed to their first item versus line by line."""
    orders = order_fact(tables, [CATEGORY_COLUMN, "Total_Revenue"]).filter(
        col("Total_Revenue").isNotNull()
    )
    products = (
        sold_lines(tables)
        .groupBy("product_id")
        .agg(F.sum(line_revenue_cents() * col("copies")).alias("by_line"))
    )
    attributions = [
        orders.select(
            CATEGORY_COLUMN, to_cents("Total_Revenue").alias("by_first_item")
        ),
        with_product(tables, products).select(CATEGORY_COLUMN, "by_line"),
    ]
    return (
        union_by_name(attributions)
        .groupBy(CATEGORY_COLUMN)
        .agg(
            from_cents(total("by_first_item")).alias("first_item_revenue"),
            from_cents(total("by_line")).alias("line_revenue"),
            from_cents(total("by_first_item") - total("by_line")).alias("difference"),
        )
    )


def top_products_per_category(tables: Tables, k: int = 3) -> DataFrame:
    """Return the top `k` products by revenue per non-null category, breaking ties by smallest `product_id`."""
    products = (
        sold_lines(tables)
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            from_cents(F.sum(line_revenue_cents())).alias("revenue"),
        )
    )
    categorized = with_product(tables, products).dropna(subset=CATEGORY_COLUMN)
    top_products = top_k_per_group(
        categorized, k, CATEGORY_COLUMN, desc("revenue"), "product_id"
    )
    return top_products.select(
        CATEGORY_COLUMN, "rank", "product_id", "n_lines", "revenue"
    )


def products_bought_together(tables: Tables, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders. `lift` > 1 means more often than chance."""
    lines = sold_lines(tables).filter(col("product_id").isNotNull())
    basket_items = checkpoint(
        lines.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        ).distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    item_counts = basket_items.groupBy("item").agg(count("*").cast("double"))

    pairs = find_frequent_pairs(basket_items, min_orders)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "inner",
        )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("n_baskets").alias("n_orders"),
        (
            col("n_baskets") * total_baskets / (col("baskets_a") * col("baskets_b"))
        ).alias("lift"),
    )
