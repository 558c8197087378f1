"""Date spines and the date dimension for daily dashboard metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    format_string,
    greatest,
    lit,
    month,
    months_between,
    quarter,
    sequence,
    trunc,
    weekofyear,
    when,
    year,
)

from orderlens.functions.times import day_name, elapsed_days, is_weekend, month_name
from orderlens.plans.orders import ORDER_TIMES, with_parsed_timestamps

# Default date range for the date dimension and daily reports.
FIRST_DAY = date(2016, 9, 1)
LAST_DAY = date(2018, 10, 31)

# Timestamps beyond these limits are treated as sentinel values.
_MAX_ORDER_DAYS = 366
_MAX_MONTHS_FROM_MEDIAN = 240


def date_spine(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return one row per `day` in the inclusive range, or no rows if `last_day` precedes `first_day`."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(first_day), col("id").cast("int")).alias("day"))


def order_date_spine(orders: DataFrame) -> DataFrame:
    """Return one row per `day` of the full months from the first purchase to the last timestamp, including estimates.

    Sentinel dates such as 9999-12-31 or 1970-01-01 do not extend the range: a timestamp must fall within a year
    after its order's purchase, and a purchase within twenty years of the median purchase.
    """
    range_checks = {
        name: elapsed_days("purchased_at", name).between(0, _MAX_ORDER_DAYS)
        for name in ORDER_TIMES
    }
    valid_timestamps = (
        when(condition, col(name)) for name, condition in range_checks.items()
    )
    months = (
        with_parsed_timestamps(orders)
        .groupBy(trunc(col("purchased_at").cast("date"), "month").alias("month"))
        .agg(
            count("purchased_at").alias("n"),
            F.max(greatest(*valid_timestamps)).cast("date").alias("latest"),
        )
    )
    global_window = Window.partitionBy()
    reaches_median = 2 * F.sum("n").over(Window.orderBy("month")) >= F.sum("n").over(
        global_window
    )
    median_month = F.min(when(col("past_half"), col("month"))).over(global_window)
    date_range = (
        months.withColumn("past_half", reaches_median)
        .withColumn("months_off", F.abs(months_between("month", median_month)))
        .filter(col("months_off") <= _MAX_MONTHS_FROM_MEDIAN)
        .agg(
            F.min("month").alias("first_day"),
            F.last_day(F.max("latest")).alias("last_day"),
        )
    )
    offsets = explode(sequence(lit(0), datediff("last_day", "first_day")))
    return date_range.withColumn("offset", offsets).select(
        date_add("first_day", "offset").alias("day")
    )


def date_dimension(days: DataFrame) -> DataFrame:
    """Build the date dimension, with twelve calendar attributes per `day`.

    Weeks are ISO weeks while years are calendar years, so 2017-01-01 is in week 52 of year 2017.
    """
    day = col("day")
    return days.select(
        day.cast("string").alias("Date"),
        year(day).alias("Year"),
        month(day).alias("Month_Num"),
        month_name(day).alias("Month_Name"),
        quarter(day).alias("Quarter"),
        format_string("Q%d %d", quarter(day), year(day)).alias("Quarter_Label"),
        weekofyear(day).alias("Week_Num"),
        day_name(day).alias("Day_Name"),
        dayofmonth(day).alias("Day_Num"),
        is_weekend(day).alias("Is_Weekend"),
        (dayofmonth(day) == 1).cast("int").alias("Is_Month_Start"),
        (day == F.last_day(day)).cast("int").alias("Is_Month_End"),
    )
