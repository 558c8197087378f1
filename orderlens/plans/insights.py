"""Standard business analyses of the order fact table.

Orders with a null grouping key are excluded, there is no minimum group size, and ties are broken by name, ascending.
Rounding a metric before or after ranking affects which rows reach the top k, so each ranking documents its choice.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_last, lit

from orderlens.functions.columns import alias_columns
from orderlens.functions.exact import (
    to_basis_points,
    to_cents,
    from_cents,
    round_to_long,
    percent,
)
from orderlens.functions.measures import (
    late_pct,
    mean,
    on_time_pct,
    pearson_corr,
    sum_money,
    rounded_mean,
)
from orderlens.functions.rules import SPEED_BUCKETS, lateness_label
from orderlens.functions.times import month_label
from orderlens.operators.grouping import group_by_non_null, fill_domain
from orderlens.operators.joins import union_by_name
from orderlens.operators.ranking import top_k, with_rank
from orderlens.plans.fact import (
    PURCHASE_MONTH_COLUMNS,
    aggregate_by_purchase_month,
    reads_columns,
)
from orderlens.sources.schemas import CATEGORY_COLUMN


def category_metrics(fact: DataFrame) -> DataFrame:
    """Compute the per-category metrics used by the category rankings, skipping any whose input column is missing."""
    metrics_by_column = {
        "Is_Late": {
            "OnTime_Rate": on_time_pct(),
            "Late_Count": F.sum("Is_Late"),
            "Total": count("Is_Late"),
            "Late_Rate_Pct": late_pct(digits=2),
        },
        "Total_Revenue": {"Total_Revenue": sum_money("Total_Revenue")},
        "Freight_Ratio": {"freight_points": mean(to_basis_points("Freight_Ratio"))},
    }
    metrics = (
        metric
        for column in fact.columns
        for metric in alias_columns(metrics_by_column.get(column, {}))
    )
    return group_by_non_null(fact, CATEGORY_COLUMN).agg(
        count("*").alias("Order_Count"), *metrics
    )


def _category_ranking(column: str) -> Callable:
    """Wrap a ranking of `category_metrics` so that it takes the fact table. The original is exposed as `of_figures`."""

    def decorator(ranking: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @reads_columns(CATEGORY_COLUMN, column)
        @wraps(ranking)
        def wrapper(fact: DataFrame, *args: int, **kwargs: int) -> DataFrame:
            return ranking(category_metrics(fact), *args, **kwargs)

        wrapper.of_figures = ranking
        return wrapper

    return decorator


@reads_columns("customer_state", "review_score")
def top_states(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` customer states by order count, with their mean review score."""
    state_metrics = group_by_non_null(fact, "customer_state").agg(
        count("*").alias("Order_Volume"),
        mean("review_score", digits=2).alias("Avg_Review"),
    )
    return top_k(state_metrics, k, desc("Order_Volume"), "customer_state")


@reads_columns("Is_Late")
def on_time_rate(fact: DataFrame) -> DataFrame:
    """Compute the percentage of deliveries that arrived by the promised time."""
    return fact.agg(on_time_pct(digits=2).alias("OnTime_Rate"))


@_category_ranking("Is_Late")
def on_time_by_category(figures: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` categories by unrounded on-time rate."""
    return top_k(
        figures.filter("Total > 0").select(CATEGORY_COLUMN, "OnTime_Rate"),
        k,
        desc("OnTime_Rate"),
        CATEGORY_COLUMN,
    )


@reads_columns("seller_state", "Days_To_Ship")
def ship_speed_by_seller_state(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` fastest and `k` slowest seller states by rounded mean days to approval. A state can be in both."""
    state_metrics = group_by_non_null(
        fact.dropna(subset="Days_To_Ship"), "seller_state"
    ).agg(mean("Days_To_Ship", digits=2).alias("Avg_Days_To_Ship"))
    sort_orders = {
        "fastest": asc("Avg_Days_To_Ship"),
        "slowest": desc("Avg_Days_To_Ship"),
    }
    return union_by_name(
        top_k(state_metrics, k, order, "seller_state").select(
            lit(side).alias("side"), "*"
        )
        for side, order in sort_orders.items()
    )


@_category_ranking("Total_Revenue")
def revenue_by_category(figures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories by revenue, including freight."""
    return top_k(
        figures.select(CATEGORY_COLUMN, "Total_Revenue"),
        k,
        desc("Total_Revenue"),
        CATEGORY_COLUMN,
    )


@_category_ranking("Is_Late")
def late_rate_by_category(figures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories by rounded late delivery rate."""
    categories = figures.filter("Total > 0").select(
        CATEGORY_COLUMN, "Late_Count", "Total", "Late_Rate_Pct"
    )
    return top_k(categories, k, desc("Late_Rate_Pct"), CATEGORY_COLUMN)


@reads_columns("review_score", "Is_Late")
def review_late_correlation(fact: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between review score and lateness, or null if either has zero variance."""
    return fact.agg(
        pearson_corr("review_score", "Is_Late", digits=4).alias("pearson_r")
    )


@reads_columns("review_score", "Is_Late")
def review_by_lateness(fact: DataFrame) -> DataFrame:
    """Compute the mean review score for on-time and for late orders."""
    return group_by_non_null(fact.dropna(subset="review_score"), "Is_Late").agg(
        mean("review_score").alias("Avg_Review_Score"),
        count("*").alias("Count"),
        lateness_label("Is_Late").alias("Is_Late_Label"),
    )


@reads_columns("payment_type", "Total_Revenue")
def payment_breakdown(fact: DataFrame) -> DataFrame:
    """Compute order count and mean revenue by primary payment type. Revenue may differ from the amount paid."""
    payment_metrics = group_by_non_null(fact, "payment_type").agg(
        count("*").alias("Order_Count"),
        from_cents(rounded_mean(to_cents("Total_Revenue"))).alias("Avg_Revenue"),
    )
    return with_rank(payment_metrics, desc("Order_Count"), "payment_type")


@reads_columns(*PURCHASE_MONTH_COLUMNS)
def monthly_orders(fact: DataFrame) -> DataFrame:
    """Count orders per purchase month, omitting empty months, and flag the peak month (the earliest if tied)."""
    monthly_counts = aggregate_by_purchase_month(fact, count("*").alias("Order_Count"))
    return with_rank(monthly_counts, desc("Order_Count"), "month").select(
        month_label("month").alias("Period"),
        "Order_Count",
        (col("rank") == 1).cast("int").alias("Is_Peak"),
    )


@_category_ranking("Freight_Ratio")
def freight_by_category(figures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories by mean freight ratio, ranked before rounding."""
    ranked = top_k(
        figures.select(CATEGORY_COLUMN, "freight_points"),
        k,
        desc_nulls_last("freight_points"),
        CATEGORY_COLUMN,
    )
    return ranked.select(
        CATEGORY_COLUMN,
        (round_to_long("freight_points") / 100).alias("Freight_Pct"),
        "rank",
    )


@reads_columns("Delivery_Speed_Bucket")
def speed_distribution(fact: DataFrame) -> DataFrame:
    """Compute the count and percentage of deliveries in each of the four speed buckets, including empty ones."""
    counts = fact.groupBy(col("Delivery_Speed_Bucket").alias("Bucket")).agg(
        count("*").alias("Count")
    )
    buckets = fill_domain(counts, "Bucket", SPEED_BUCKETS).fillna(0, "Count")
    share = percent("Count", F.sum("Count").over(Window.partitionBy()), digits=1)
    return buckets.select("Bucket", "Count", share.alias("Pct"), "position")
