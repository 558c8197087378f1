"""Streaming tables built from the review stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct

from orderlens.functions.rules import is_negative, satisfaction_label
from orderlens.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    month_label,
    to_month_index,
    parse_timestamp,
)
from orderlens.plans.orders import filter_sales, with_measures
from orderlens.streaming.feeds import deduplicate_stream, deduplicate_within_partitions
from orderlens.streaming.live_tables import AppendOnlyTable, UpsertTable

# Maximum number of days after a purchase for a review to be attributed to it.
COMPLAINT_DAYS = 60

# Exceeds the state partition count of any stream. Do not change: checkpointed state depends on this value.
_NUM_BUCKETS = 2**16


def _select_review_scores(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "order_id",
        parse_timestamp("review_creation_date").alias("created_at"),
        "review_score",
    )


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest = F.max(struct("created_at", "review_score"))
    return (
        scores.groupBy("order_id")
        .agg(latest.alias("latest"))
        .select("order_id", "latest.*")
    )


def latest_reviews(reviews: DataFrame, folder: str) -> UpsertTable:
    """Upsert the timestamp and score of each order's latest review. Ties go to the higher score; nulls rank last."""
    return UpsertTable(
        reviews, folder, merge=_get_latest_scores, prepare=_select_review_scores
    )


def compute_satisfaction_distribution(latest_scores: DataFrame) -> DataFrame:
    """Count the orders in `latest_reviews` by month and satisfaction label. Superseded reviews are not counted."""
    label_counts = latest_scores.groupBy(
        to_month_index("created_at").alias("month"),
        satisfaction_label("review_score").alias("Satisfaction_Label"),
    ).agg(count("*").alias("n_orders"))
    return label_counts.select(
        month_label("month").alias("Period"), "Satisfaction_Label", "n_orders"
    )


def late_order_complaints(
    orders: DataFrame,
    reviews: DataFrame,
    folder: str,
    within_days: int = COMPLAINT_DAYS,
) -> AppendOnlyTable:
    """Emit one alert for each negative review of a late order written within `within_days` of the purchase.

    Either side can arrive first and be arbitrarily late, so the stream-stream joins have no watermark. Join state
    stays small because it holds only late orders and negative reviews, after column pruning and deduplication.

    To handle skew, reviews are salted into hash buckets (the `lane` column), and each order is replicated only to
    the buckets that contain its reviews. This spreads a hot order's reviews across all state partitions on any
    cluster, with no extra cost for other orders.
    """
    late_orders = with_measures(filter_sales(orders)).filter(col("Is_Late") == 1)
    late_orders = deduplicate_stream(
        late_orders.select("order_id", "purchased_at", "Days_Early_Or_Late"),
        ["order_id"],
    )

    created_at = parse_timestamp("review_creation_date").alias("created_at")
    complaints = (
        reviews.filter(is_negative("review_score"))
        .select("order_id", "review_id", created_at)
        .dropna()
    )
    complaints = complaints.withColumn(
        "lane", pmod(F.hash("review_id", "created_at"), lit(_NUM_BUCKETS))
    )
    salted_keys = deduplicate_stream(
        complaints.select("order_id", "lane"), ["order_id", "lane"]
    )
    deduplicated_complaints = deduplicate_within_partitions(
        complaints, complaints.columns
    )

    is_within_window = elapsed_seconds("purchased_at", "created_at").between(
        0, within_days * SECONDS_PER_DAY
    )
    matches = (
        late_orders.join(salted_keys, "order_id")
        .join(deduplicated_complaints, ["order_id", "lane"])
        .filter(is_within_window)
    )
    alerts = matches.select(
        "order_id", "review_id", "Days_Early_Or_Late"
    ).dropDuplicates(["order_id", "review_id"])
    return AppendOnlyTable(alerts, folder)
