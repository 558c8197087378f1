"""Daily order forecasts by state, for delivery capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from orderlens.functions.measures import total
from orderlens.operators.grouping import group_by_non_null
from orderlens.plans.calendar import FIRST_DAY
from orderlens.plans.fact import reads_columns

FORECAST_START = date(2018, 9, 1)
HORIZON_DAYS = 28

# The level is estimated from the last eight full weeks; growth compares them with the previous eight.
LEVEL_DAYS = 56

# Fraction of recent growth that is expected to continue.
GROWTH_DAMPING = 0.5

# Half-life of the exponential decay applied to orders when computing each state's share.
SHARE_HALF_LIFE_DAYS = 120

# Pseudocount added to the numerator and denominator to stabilize ratios of small counts.
PRIOR_ORDERS = 50


def _aggregate_daily_orders(
    fact: DataFrame, first_day: date, last_day: date, age_days: Column
) -> DataFrame:
    """Count orders per state and day as `n`. `demand` holds the same count, but only for historical days."""
    orders = fact.withColumn("day", col("purchased_at").cast("date"))
    orders_in_range = orders.filter(col("day").between(lit(first_day), lit(last_day)))
    daily_orders = group_by_non_null(orders_in_range, "customer_state", "day").agg(
        count("*").alias("n")
    )
    return daily_orders.withColumn("demand", when(age_days > 0, col("n")))


def _estimate_forecast_components(
    daily_orders: DataFrame, age_days: Column
) -> DataFrame:
    """Return the forecast components for each state with historical orders.

    `level` and `actuals` are per state; `growth` and weekly seasonality (`rhythm`) are platform-wide.
    """

    def sum_demand_if(condition: Column) -> Column:
        return total(when(condition, col("demand")))

    def platform_total(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy())

    state_stats = daily_orders.groupBy("customer_state").agg(
        total("demand").alias("history"),
        sum_demand_if(age_days <= LEVEL_DAYS).alias("recent"),
        sum_demand_if(age_days.between(LEVEL_DAYS + 1, 2 * LEVEL_DAYS)).alias(
            "earlier"
        ),
        total(col("demand") * 0.5 ** (age_days / SHARE_HALF_LIFE_DAYS)).alias("faded"),
        *(
            sum_demand_if(F.weekday("day") == weekday).alias(f"weekday_{weekday}")
            for weekday in range(7)
        ),
        map_from_entries(collect_list(when(age_days <= 0, struct("day", "n")))).alias(
            "actuals"
        ),
    )
    weekday_mean = platform_total("history") / 7 + PRIOR_ORDERS
    return state_stats.filter(col("history") > 0).select(
        "customer_state",
        "actuals",
        (
            platform_total("recent")
            / LEVEL_DAYS
            * col("faded")
            / platform_total("faded")
        ).alias("level"),
        (
            (platform_total("recent") + PRIOR_ORDERS)
            / (platform_total("earlier") + PRIOR_ORDERS)
        ).alias("growth"),
        array(
            *(
                (platform_total(f"weekday_{n}") + PRIOR_ORDERS) / weekday_mean
                for n in range(7)
            )
        ).alias("rhythm"),
    )


@reads_columns("customer_state", "purchased_at")
def state_order_forecast(
    fact: DataFrame,
    start: date = FORECAST_START,
    days: int = HORIZON_DAYS,
    history_start: date = FIRST_DAY,
) -> DataFrame:
    """Return daily forecast and actual orders for `days` days from `start`, for each state with prior orders.

    Most states have too few orders to estimate their own trend or weekly seasonality, so the forecast is
    top-down: platform demand (recent level * damped growth * weekday factor) is allocated to states by their
    recent share of orders. Only orders before `start` are used to fit the forecast.
    """
    last_day = start + timedelta(days=days - 1)
    age_days = datediff(lit(start), "day")
    components = _estimate_forecast_components(
        _aggregate_daily_orders(fact, history_start, last_day, age_days), age_days
    )

    periods_since_level = (LEVEL_DAYS / 2 - age_days) / LEVEL_DAYS
    damped_growth = col("growth") ** (GROWTH_DAMPING * periods_since_level)
    return components.withColumn(
        "day", explode(sequence(lit(start), lit(last_day)))
    ).select(
        "customer_state",
        "day",
        coalesce(try_element_at("actuals", "day"), lit(0)).alias("actual_orders"),
        (col("level") * damped_growth * get("rhythm", F.weekday("day"))).alias(
            "forecast_orders"
        ),
    )
