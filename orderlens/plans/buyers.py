"""Buyer payment and retention analyses. Buyers are keyed by `customer_unique_id`; `customer_id` changes per order."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    lit,
    struct,
    when,
)

from orderlens.functions.exact import to_cents, from_cents, percent
from orderlens.functions.measures import percent_where, total, rounded_mean
from orderlens.functions.times import month_label, to_month_index
from orderlens.operators.grouping import group_by_non_null, filter_not_null
from orderlens.operators.quantiles import histogram
from orderlens.plans.calendar import LAST_DAY
from orderlens.plans.fact import (
    PURCHASE_MONTH_COLUMNS,
    distinct_order_fact,
    purchase_month,
    reads_columns,
)
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import checkpoint

MAX_SCORE = 5

# Histogram block width; caps the distinct metric values a task sorts when ranking.
_BLOCK_WIDTH = 10_000


@reads_columns("customer_unique_id", *PURCHASE_MONTH_COLUMNS)
def buyer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute buyer retention by first-purchase month and months since that purchase.

    Each buyer is aggregated to a set of purchase months, so its size is bounded regardless of order count.
    """
    buyers = group_by_non_null(fact, "customer_unique_id").agg(
        F.min(purchase_month()).alias("first_month"),
        collect_set(purchase_month()).alias("months"),
    )
    activity = (
        buyers.select("first_month", explode("months").alias("month"))
        .groupBy("first_month", "month")
        .agg(count("*").alias("n_buyers"))
    )
    cohort_size = first("n_buyers").over(
        Window.partitionBy("first_month").orderBy("month")
    )
    return activity.select(
        month_label("first_month").alias("cohort"),
        (col("month") - col("first_month")).alias("months_since"),
        "n_buyers",
        cohort_size.alias("cohort_size"),
        percent("n_buyers", cohort_size).alias("retention_pct"),
    )


@reads_columns("payment_type", "payment_installments", "Total_Revenue")
def installment_profile(fact: DataFrame) -> DataFrame:
    """Return order count and mean order value by payment type and installments, to show if credit raises spend."""
    payment_plans = group_by_non_null(fact, "payment_type", "payment_installments").agg(
        count("*").alias("n_orders"),
        from_cents(rounded_mean(to_cents("Total_Revenue"))).alias("avg_revenue"),
    )
    orders_per_type = F.sum("n_orders").over(Window.partitionBy("payment_type"))
    return payment_plans.withColumn(
        "share_of_type_pct", percent("n_orders", orders_per_type)
    )


@reads_columns("customer_unique_id", "purchased_at", "order_id", "Is_Late")
def repeat_rate_by_first_delivery(fact: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate per monthly cohort, split by whether the first order was late.

    This shows the cost of late delivery beyond bad reviews. Orders placed in the same second count as one
    purchase, and ties for the first order are broken by the smallest `order_id`.
    """
    buyers = group_by_non_null(
        filter_not_null(fact, "purchased_at"), "customer_unique_id"
    ).agg(
        F.min(struct("purchased_at", "order_id", "Is_Late")).alias("first"),
        F.max("purchased_at").alias("last_at"),
    )
    is_repeat_buyer = col("last_at") > col("purchased_at")
    return (
        buyers.select("first.*", "last_at")
        .groupBy(month_label(to_month_index("purchased_at")).alias("cohort"), "Is_Late")
        .agg(
            count("*").alias("n_buyers"),
            count_if(is_repeat_buyer).alias("n_returned"),
            percent_where(is_repeat_buyer).alias("repeat_pct"),
        )
    )


def _quantile_score(buyers: DataFrame, metric: Column) -> Column:
    """Score from 1 to `MAX_SCORE` by the share of buyers with a strictly lower `metric`, using per-score cutoffs."""
    n_below = col("n_through") - col("n")
    n_total = col("n_total")
    cutoff_exprs = (
        F.min(when(MAX_SCORE * n_below >= i * n_total, col("merit")))
        for i in range(1, MAX_SCORE)
    )
    counts = histogram(
        buyers.select(metric.alias("merit")), "merit", block_width=_BLOCK_WIDTH
    )
    cutoffs = counts.agg(array(*cutoff_exprs)).scalar()
    return sum(
        (when(metric >= cutoffs[i], 1).otherwise(0) for i in range(MAX_SCORE - 1)),
        lit(1),
    )


def buyer_value_scores(tables: Tables, as_of: date = LAST_DAY) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer, with quintile scores.

    Duplicate orders count once. Scores are exact, and tied values get the same score.
    """
    orders = distinct_order_fact(
        tables, ["customer_unique_id", "purchased_at", "Total_Revenue"]
    )
    buyers = checkpoint(
        group_by_non_null(
            filter_not_null(orders, "purchased_at"), "customer_unique_id"
        ).agg(
            datediff(lit(as_of), F.max("purchased_at").cast("date")).alias(
                "recency_days"
            ),
            count("*").alias("n_orders"),
            total(to_cents("Total_Revenue")).alias("cents"),
        )
    )
    return buyers.select(
        "customer_unique_id",
        "recency_days",
        "n_orders",
        from_cents("cents").alias("revenue"),
        _quantile_score(buyers, -col("recency_days")).alias("recency_score"),
        _quantile_score(buyers, col("n_orders")).alias("frequency_score"),
        _quantile_score(buyers, col("cents")).alias("revenue_score"),
    )
