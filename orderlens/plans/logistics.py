"""Delivery delays by location and period, and their impact on review scores."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from orderlens.functions.columns import alias_columns
from orderlens.functions.exact import percent, ratio
from orderlens.functions.geo import haversine_km
from orderlens.functions.measures import late_pct, mean, percent_where
from orderlens.functions.rules import is_negative
from orderlens.functions.times import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    month_label,
    to_month_index,
)
from orderlens.operators.grouping import group_by_non_null, filter_not_null
from orderlens.operators.quantiles import histogram, quantile
from orderlens.operators.ranking import lag_if_consecutive
from orderlens.operators.skew import skew_join
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY, date_spine
from orderlens.plans.fact import (
    PURCHASE_MONTH_COLUMNS,
    order_fact,
    aggregate_by_purchase_month,
    reads_columns,
)
from orderlens.plans.locations import zip_prefix_coordinates
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import checkpoint_as_table

# Distance band for orders whose seller or customer has no coordinates.
UNKNOWN_BAND = -1


@reads_columns(*PURCHASE_MONTH_COLUMNS, "Is_Late")
def growth_vs_lateness(fact: DataFrame) -> DataFrame:
    """Compute monthly order count and late rate, and the change in each from the previous calendar month."""
    monthly = aggregate_by_purchase_month(
        fact, count("*").alias("Order_Count"), late_pct().alias("Late_Rate_Pct")
    )
    previous_count = lag_if_consecutive("Order_Count", "month")
    return monthly.select(
        month_label("month").alias("Period"),
        "Order_Count",
        percent(col("Order_Count") - previous_count, previous_count).alias(
            "Growth_Pct"
        ),
        "Late_Rate_Pct",
        (col("Late_Rate_Pct") - lag_if_consecutive("Late_Rate_Pct", "month")).alias(
            "Late_Rate_Change"
        ),
    )


@reads_columns("seller_state", "customer_state", "Total_Delivery_Days", "Is_Late")
def delivery_lane_performance(fact: DataFrame) -> DataFrame:
    """Compute mean, exact median and p90 delivery days, and the late rate, per seller state and customer state."""
    lane_keys = ["seller_state", "customer_state"]
    days_column = "Total_Delivery_Days"
    lateness_aggregates = {"late": F.sum("Is_Late"), "timed": count("Is_Late")}
    return (
        histogram(
            fact.dropna(subset=lane_keys),
            days_column,
            lane_keys,
            extra=lateness_aggregates,
        )
        .groupBy(*lane_keys)
        .agg(
            F.sum("n").alias("n_orders"),
            ratio(F.sum(col(days_column) * col("n")), F.sum("n")).alias("avg_days"),
            quantile(days_column, 0.5).alias("median_days"),
            quantile(days_column, 0.9).alias("p90_days"),
            percent(F.sum("late"), F.sum("timed")).alias("late_rate_pct"),
        )
    )


def _backlog_change(day: Column, opened: int = 0, overdue: int = 0) -> Column:
    return struct(
        day.alias("day"), lit(opened).alias("opened"), lit(overdue).alias("overdue")
    )


@reads_columns("purchased_at", "delivered_at", "promised_at")
def daily_open_backlog(
    fact: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Count the undelivered orders at the end of each day, and how many have reached their promised date.

    Each order emits at most four deltas, which are summed per day and accumulated over the date spine.
    This avoids a range join between orders and the days on which they are open.
    """
    purchase_date, delivery_date, promised_date = (
        col(name).cast("date") for name in daily_open_backlog.columns
    )
    due_date = when(promised_date.isNotNull(), greatest(purchase_date, promised_date))

    def is_open_on(day: Column) -> Column:
        return day.isNotNull() & (delivery_date.isNull() | (delivery_date > day))

    deltas = array(
        _backlog_change(purchase_date, opened=1),
        _backlog_change(delivery_date, opened=-1),
        _backlog_change(when(is_open_on(due_date), due_date), overdue=1),
        _backlog_change(when(is_open_on(due_date), delivery_date), overdue=-1),
    )
    daily_deltas = (
        fact.select(inline(when(is_open_on(purchase_date), deltas)))
        .filter(col("day") <= lit(last_day))
        .groupBy(greatest("day", lit(first_day)).alias("day"))
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    )
    calendar = (
        date_spine(fact.sparkSession, first_day, last_day)
        .join(daily_deltas, "day", "left")
        .fillna(0)
    )
    running_window = Window.orderBy("day")
    return calendar.select(
        "day",
        F.sum("opened").over(running_window).alias("n_open"),
        F.sum("overdue").over(running_window).alias("n_overdue"),
    )


@reads_columns("Days_Early_Or_Late", "review_score")
def review_by_delay_days(fact: DataFrame) -> DataFrame:
    """Compute the mean review score and percentage of negative reviews by number of days early or late."""
    return group_by_non_null(
        fact.dropna(subset="review_score"), "Days_Early_Or_Late"
    ).agg(
        count("*").alias("n_orders"),
        mean("review_score").alias("avg_review"),
        percent_where(is_negative("review_score")).alias("negative_pct"),
    )


@reads_columns("customer_state", "Is_Late", "review_score")
def state_satisfaction_gap(fact: DataFrame) -> DataFrame:
    """Compute the gap between each state's mean review score and the platform's, and the part explained by lateness.

    `lateness_gap` is the expected gap if the state's on-time and late orders each scored their platform-wide mean.
    """
    score_totals = group_by_non_null(
        filter_not_null(fact, "review_score"), "customer_state", "Is_Late"
    ).agg(count("*").alias("n"), F.sum("review_score").alias("points"))

    def expected_score_sum(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys)
        return col("n") * (F.sum("points").over(window) / F.sum("n").over(window))

    actual_mean, expected_mean, platform_mean = (
        F.sum(name) / F.sum("n") for name in ("points", "by_lateness", "platform")
    )
    return (
        score_totals.withColumns(
            {
                "by_lateness": expected_score_sum("Is_Late"),
                "platform": expected_score_sum(),
            }
        )
        .groupBy("customer_state")
        .agg(
            F.sum("n").alias("n_orders"),
            actual_mean.alias("avg_review"),
            (actual_mean - platform_mean).alias("gap"),
            (expected_mean - platform_mean).alias("lateness_gap"),
            (actual_mean - expected_mean).alias("other_gap"),
        )
    )


@reads_columns(
    "purchased_at", "approved_at", "handed_over_at", "delivered_at", "Is_Late"
)
def delivery_stage_breakdown(fact: DataFrame) -> DataFrame:
    """Compute the mean days spent in approval, with the seller and in transit, by purchase month and lateness.

    The fact table's stage measures end at carrier handover, so they cannot attribute delays to sellers or carriers.
    Only orders whose four timestamps are non-null and in sequence are included, so the stages sum to the total.
    """
    stages = {
        "approval_days": elapsed_seconds("purchased_at", "approved_at"),
        "seller_days": elapsed_seconds("approved_at", "handed_over_at"),
        "carrier_days": elapsed_seconds("handed_over_at", "delivered_at"),
    }
    durations = fact.select(
        to_month_index("purchased_at").alias("month"), "Is_Late", *alias_columns(stages)
    )
    is_valid = reduce(
        and_, (col(stage) >= 0 for stage in stages), col("Is_Late").isNotNull()
    )
    means = alias_columns(
        {stage: avg(when(is_valid, col(stage))) / SECONDS_PER_DAY for stage in stages}
    )
    monthly = durations.groupBy("month", "Is_Late").agg(
        count_if(is_valid).alias("n_orders"), *means
    )
    return monthly.filter("n_orders > 0").select(
        month_label("month").alias("Period"), "Is_Late", "n_orders", *stages
    )


def shipping_distance_profile(tables: Tables, band_km: int = 250) -> DataFrame:
    """Compute mean delivery days and late rate, bucketed by the distance between the seller and customer zip prefixes."""
    zip_columns = {
        "seller": "seller_zip_code_prefix",
        "customer": "customer_zip_code_prefix",
    }
    orders = order_fact(
        tables, [*zip_columns.values(), "Total_Delivery_Days", "Is_Late"]
    )
    coordinates = checkpoint_as_table(
        zip_prefix_coordinates(tables["geolocation"]).select(
            "zip_code_prefix", "lat", "lng"
        )
    )
    for role, zip_column in zip_columns.items():
        orders = skew_join(
            orders,
            coordinates.toDF(zip_column, f"{role}_lat", f"{role}_lng"),
            zip_column,
        )

    distance = haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    band = coalesce(
        (floor(distance / band_km) * band_km).cast("int"), lit(UNKNOWN_BAND)
    )
    return orders.groupBy(band.alias("band_km")).agg(
        count("*").alias("n_orders"),
        mean("Total_Delivery_Days").alias("avg_days"),
        late_pct().alias("late_rate_pct"),
    )
