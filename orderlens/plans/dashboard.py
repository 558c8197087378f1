"""Datasets for the operations dashboard: KPI cards, charts, slicers and pivot tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    struct,
    when,
)

from orderlens.functions.columns import ColumnOrName, alias_columns
from orderlens.functions.exact import to_cents, from_cents, percent, ratio
from orderlens.functions.measures import total, sum_money
from orderlens.functions.times import is_weekend, month_label
from orderlens.operators.grouping import pivot_table, with_null_row
from orderlens.operators.sampling import stratified_sample
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY, date_spine
from orderlens.plans.fact import (
    PURCHASE_MONTH_COLUMNS,
    aggregate_by_purchase_month,
    purchase_month,
    reads_columns,
)
from orderlens.sources.schemas import CATEGORY_COLUMN

SLICER_COLUMNS = (
    "Purchase_Year",
    "customer_state",
    "payment_type",
    "Delivery_Speed_Bucket",
)
MAIN_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")

# Labels for an unfiltered slicer and for a null slicer value.
ALL = "(all)"
BLANK = "(blank)"

_KPI_INPUT_COLUMNS = (
    *PURCHASE_MONTH_COLUMNS,
    "Is_Late",
    "review_score",
    "Total_Revenue",
    CATEGORY_COLUMN,
)


def slice_fact(fact: DataFrame, filters: Mapping[str, Collection]) -> DataFrame:
    """Filter the fact table to rows with an allowed value in every given column. Nulls never match.

    The result can replace the fact table as input to any analysis.
    """
    for column, values in filters.items():
        fact = fact.filter(col(column).isin(list(values)))
    return fact


def _partial_kpi_aggregates() -> dict[str, Column]:
    """Return partial KPI aggregates that can be merged across groups."""
    return {
        "first_month": F.min(purchase_month()),
        "last_month": F.max(purchase_month()),
        "orders": count("*"),
        "on_time": count_if(col("Is_Late") == 0),
        "timed": count("Is_Late"),
        "score_sum": F.sum("review_score"),
        "scored": count("review_score"),
        "cents": total(to_cents("Total_Revenue")),
    }


def _merge_kpi_aggregates() -> list[Column]:
    merge_functions = {"first_month": F.min, "last_month": F.max}
    return [
        merge_functions.get(name, F.sum)(name).alias(name)
        for name in _partial_kpi_aggregates()
    ]


def _final_kpi_aggregates() -> list[Column]:
    """Return the final KPI expressions, which expect one row of `_partial_kpi_aggregates` per category."""
    revenue_sort_key = when(
        col(CATEGORY_COLUMN).isNotNull(), struct(-col("cents"), CATEGORY_COLUMN)
    )
    return [
        total("orders").alias("Order_Count"),
        month_label(F.min("first_month")).alias("First_Period"),
        month_label(F.max("last_month")).alias("Last_Period"),
        percent(F.sum("on_time"), F.sum("timed"), digits=2).alias("OnTime_Rate"),
        ratio(F.sum("score_sum"), F.sum("scored"), digits=2).alias("Avg_Review"),
        from_cents(total("cents")).alias("Total_Revenue"),
        F.min(revenue_sort_key)[CATEGORY_COLUMN].alias("Top_Category"),
    ]


@reads_columns(*_KPI_INPUT_COLUMNS)
def kpi_summary(fact: DataFrame) -> DataFrame:
    """Compute the headline KPIs: order count, first and last month, on-time rate, mean review, revenue and top category."""
    return (
        fact.groupBy(CATEGORY_COLUMN)
        .agg(*alias_columns(_partial_kpi_aggregates()))
        .agg(*_final_kpi_aggregates())
    )


def _group_by_slicers(
    fact: DataFrame, slicers: Sequence[str], key: ColumnOrName
) -> GroupedData:
    """Group by the slicer columns, cast to string, and `key`. Nulls and values equal to `ALL` become `BLANK`."""
    labels = {name: col(name).cast("string") for name in slicers}
    return fact.groupBy(
        *(
            when(label != ALL, label).otherwise(BLANK).alias(name)
            for name, label in labels.items()
        ),
        key
    )


@reads_columns(*dict.fromkeys((*SLICER_COLUMNS, *_KPI_INPUT_COLUMNS)))
def sliced_cards(fact: DataFrame, slicers: Sequence[str] = SLICER_COLUMNS) -> DataFrame:
    """Compute the `kpi_summary` KPIs for every combination of slicer values, including `ALL`, that has orders.

    The fact table is pre-aggregated at the finest slicer grain, so the sixteen grouping sets expand that small
    result rather than the individual orders.
    """
    pre_aggregated = _group_by_slicers(fact, slicers, CATEGORY_COLUMN).agg(
        *alias_columns(_partial_kpi_aggregates())
    )
    grouping_sets = [
        [*subset, CATEGORY_COLUMN]
        for size in range(len(slicers) + 1)
        for subset in combinations(slicers, size)
    ]
    per_category = pre_aggregated.groupingSets(
        grouping_sets, *slicers, CATEGORY_COLUMN
    ).agg(*_merge_kpi_aggregates())
    return (
        per_category.fillna(ALL, list(slicers))
        .groupBy(*slicers)
        .agg(*_final_kpi_aggregates())
    )


@reads_columns(
    *dict.fromkeys((*SLICER_COLUMNS, *PURCHASE_MONTH_COLUMNS, "Total_Revenue"))
)
def chart_cells(fact: DataFrame, slicers: Sequence[str] = SLICER_COLUMNS) -> DataFrame:
    """Aggregate order count and revenue by slicer values and `Period` (the purchase month, or null if unknown)."""
    cells = _group_by_slicers(fact, slicers, purchase_month().alias("month")).agg(
        count("*").alias("Order_Count"),
        sum_money("Total_Revenue").alias("Total_Revenue"),
    )
    return cells.select(
        *slicers, month_label("month").alias("Period"), "Order_Count", "Total_Revenue"
    )


def chart_tables(
    cells: DataFrame, slicers: Sequence[str] = SLICER_COLUMNS
) -> dict[str, DataFrame]:
    """Build the two chart tables from `chart_cells`. To chart a slicer selection, sum the rows that match it."""
    all_months = cells.groupBy(*slicers).agg(
        lit(ALL).alias("Period"),
        F.sum("Order_Count").alias("Order_Count"),
        sum_money("Total_Revenue").alias("Total_Revenue"),
    )
    return {
        "revenue_trend": cells.dropna(subset="Period"),
        "orders_by_state": all_months,
    }


@reads_columns(*PURCHASE_MONTH_COLUMNS, "Total_Revenue")
def revenue_trend(fact: DataFrame) -> DataFrame:
    """Compute revenue and its running total for each purchase month that has orders."""
    monthly_revenue = aggregate_by_purchase_month(
        fact, total(to_cents("Total_Revenue")).alias("cents")
    )
    return monthly_revenue.select(
        month_label("month").alias("Period"),
        from_cents("cents").alias("Total_Revenue"),
        from_cents(F.sum("cents").over(Window.orderBy("month"))).alias(
            "Running_Revenue"
        ),
    )


@reads_columns("customer_state")
def orders_by_state(fact: DataFrame) -> DataFrame:
    """Compute order count and share per customer state. Orders with a null state count only in the denominator."""
    state_counts = fact.groupBy("customer_state").agg(count("*").alias("Order_Count"))
    share = percent("Order_Count", F.sum("Order_Count").over(Window.partitionBy()))
    return state_counts.withColumn("Share_Pct", share).dropna(subset="customer_state")


@reads_columns("customer_state", "payment_type", "Total_Revenue")
def state_payment_pivot(
    fact: DataFrame, payment_types: Sequence[str] = MAIN_PAYMENT_TYPES
) -> DataFrame:
    """Pivot revenue with customer states as rows and payment types as columns. Empty cells are null."""
    return pivot_table(
        fact,
        rows=["customer_state"],
        column="payment_type",
        values=payment_types,
        amount=to_cents("Total_Revenue"),
        aggregate=lambda amount: from_cents(F.sum(amount)),
    )


@reads_columns("customer_state", "customer_city", "Total_Revenue")
def geography_subtotals(fact: DataFrame) -> DataFrame:
    """Roll up orders and revenue by city, state and grand total. `level` distinguishes subtotals from null locations."""
    geo_keys = ("customer_state", "customer_city")
    city_totals = fact.groupBy(*geo_keys).agg(
        count("*").alias("orders"), F.sum(to_cents("Total_Revenue")).alias("cents")
    )
    level = (
        when(grouping("customer_state") == 1, "total")
        .when(grouping("customer_city") == 1, "state")
        .otherwise("city")
    )
    return (
        with_null_row(city_totals)
        .rollup(*geo_keys)
        .agg(
            level.alias("level"),
            total("orders").alias("Order_Count"),
            from_cents(total("cents")).alias("Total_Revenue"),
        )
        .filter((col("Order_Count") > 0) | (col("level") == "total"))
        .select("level", *geo_keys, "Order_Count", "Total_Revenue")
    )


@reads_columns("purchased_at", "Total_Revenue")
def daily_calendar_revenue(
    fact: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute daily order count, revenue and its seven-day moving average, including days with no orders."""
    daily_totals = fact.groupBy(col("purchased_at").cast("date").alias("day")).agg(
        count("*").alias("Order_Count"), F.sum(to_cents("Total_Revenue")).alias("cents")
    )
    calendar = (
        date_spine(fact.sparkSession, first_day, last_day)
        .join(daily_totals, "day", "left")
        .fillna(0)
    )
    return calendar.select(
        col("day").cast("string").alias("Date"),
        is_weekend("day").alias("Is_Weekend"),
        "Order_Count",
        from_cents("cents").alias("Total_Revenue"),
        from_cents(avg("cents").over(Window.orderBy("day").rowsBetween(-6, 0))).alias(
            "Revenue_7d_Avg"
        ),
    )


@reads_columns("order_id", "customer_state", "Is_Late")
def sample_extract(fact: DataFrame, one_in: int = 20, at_least: int = 30) -> DataFrame:
    """Return a weighted sample of distinct orders, stratified to cover every state and small enough for desktop tools."""
    orders = fact.select(*sample_extract.columns).distinct()
    return stratified_sample(
        orders,
        "customer_state",
        "order_id",
        lambda stratum_size: greatest(ceil(stratum_size / one_in), lit(at_least)),
    )
