"""Data quality checks for the order fact table.

Percentages here use all rows as the denominator. The insights use non-null rows, so the two differ by design.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from orderlens.functions.columns import alias_columns
from orderlens.functions.exact import (
    to_cents,
    from_cents,
    round_to_long,
    percent,
    divide_and_round,
)
from orderlens.functions.rules import SLOW_SHIP_DAYS
from orderlens.functions.times import month_label
from orderlens.operators.grouping import fill_domain
from orderlens.operators.joins import combine_single_rows
from orderlens.operators.quantiles import count_above_quantile, histogram, quantile
from orderlens.operators.ranking import lag_if_consecutive
from orderlens.plans.fact import aggregate_by_purchase_month, reads_columns
from orderlens.sources.schemas import FACT_COLUMNS

# Audit thresholds and the columns to profile.
NULL_FLAG_PCT = 5.0
REVENUE_OUTLIER_QUANTILE = 0.99
CATEGORICAL_COLUMNS = (
    "order_status",
    "Delivery_Speed_Bucket",
    "Satisfaction_Label",
    "payment_type",
)
NUMERIC_COLUMNS = (
    "Total_Revenue",
    "Total_Delivery_Days",
    "Days_To_Ship",
    "review_score",
)

# Histogram block width in cents; caps the distinct amounts a task sorts for exact quantiles.
_BLOCK_CENTS = 10_000


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging null percentage, order revenue and days to approval."""

    null_flag_pct: float = NULL_FLAG_PCT
    outlier_quantile: float = REVENUE_OUTLIER_QUANTILE
    slow_ship_days: int = SLOW_SHIP_DAYS


def _non_null_counts(table: DataFrame) -> list[Column]:
    """Build the aggregates `n_rows` and `filled`, a map from column name to non-null count."""
    counts = array(*map(count, table.columns))
    return [
        count("*").alias("n_rows"),
        map_from_arrays(lit(table.columns), counts).alias("filled"),
    ]


def compute_audit_counts(
    table: DataFrame, slow_ship_days: int = SLOW_SHIP_DAYS
) -> DataFrame:
    """Return one row of counts for `null_profile` and `anomaly_summary`, so they can share a single scan."""
    counts = {}
    if "Days_To_Ship" in table.columns:
        counts["n_slow_ship"] = count_if(col("Days_To_Ship") > slow_ship_days)
        counts["n_negative_ship"] = count_if(col("Days_To_Ship") < 0)
    if "Is_Late" in table.columns:
        counts["n_late"] = count_if(col("Is_Late") == 1)
    return table.agg(*_non_null_counts(table), *alias_columns(counts))


def _null_percentages(non_null_counts: DataFrame) -> DataFrame:
    """Explode the non-null counts into one row per `column_name`, with `n_null` and `null_pct`."""
    n_null = col("n_rows") - col("n_filled")
    per_column = non_null_counts.select(
        "*", explode("filled").alias("column_name", "n_filled")
    )
    return per_column.withColumns(
        {"n_null": n_null, "null_pct": percent(n_null, "n_rows", digits=2)}
    )


@reads_columns(*FACT_COLUMNS)
def null_profile(
    table: DataFrame, flag_pct: float = NULL_FLAG_PCT, counted: DataFrame | None = None
) -> DataFrame:
    """Return the null count, null percentage and severity of each column.

    Severity uses the rounded percentage: "ok" at 0, "flag" above `flag_pct`, otherwise "warn".
    Pass `counted` to reuse the table's `compute_audit_counts` result.
    """
    null_pct = col("null_pct")
    severity = (
        when(null_pct > flag_pct, "flag").when(null_pct > 0, "warn").otherwise("ok")
    )
    null_stats = _null_percentages(
        compute_audit_counts(table) if counted is None else counted
    )
    return null_stats.select(
        "column_name", "n_null", "null_pct", severity.alias("severity")
    )


@reads_columns(*FACT_COLUMNS)
def monthly_null_drift(fact: DataFrame, flag_pct: float = NULL_FLAG_PCT) -> DataFrame:
    """Compare each column's null rate per purchase month with the previous month, to show when a feed broke."""
    return _null_percentages(
        aggregate_by_purchase_month(fact, *_non_null_counts(fact))
    ).select(
        month_label("month").alias("Period"),
        "column_name",
        "n_rows",
        "n_null",
        "null_pct",
        lag_if_consecutive("null_pct", "month", "column_name").alias(
            "previous_null_pct"
        ),
        (col("null_pct") > flag_pct).alias("flagged"),
    )


@reads_columns(*CATEGORICAL_COLUMNS)
def category_profile(
    table: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the count and percentage of each value in the given categorical columns, including null."""
    strings_df = table.select(*(col(name).cast("string") for name in columns))
    unpivoted = strings_df.unpivot([], None, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    return counts.withColumn(
        "pct",
        percent("n", F.sum("n").over(Window.partitionBy("column_name")), digits=1),
    )


@reads_columns(*NUMERIC_COLUMNS)
def numeric_profile(
    table: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return the min, max, mean and exact median to two decimals. Columns must have at most two decimal places."""
    scaled_df = table.select(*(to_cents(name).alias(name) for name in columns)).unpivot(
        [], None, "column_name", "value"
    )
    profile = (
        histogram(scaled_df, "value", ["column_name"], _BLOCK_CENTS)
        .groupBy("column_name")
        .agg(
            from_cents(F.min("value")).alias("min"),
            from_cents(F.max("value")).alias("max"),
            from_cents(
                divide_and_round(F.sum(col("value") * col("n")), F.sum("n"))
            ).alias("mean"),
            from_cents(round_to_long(quantile("value", 0.5))).alias("median"),
        )
    )
    return fill_domain(profile, "column_name", columns).drop("position")


def _revenue_histogram(fact: DataFrame) -> DataFrame:
    return histogram(
        fact.select(to_cents("Total_Revenue").alias("cents")),
        "cents",
        block_width=_BLOCK_CENTS,
    )


@reads_columns("order_id", "Total_Revenue")
def revenue_outlier_orders(
    fact: DataFrame, q: float = REVENUE_OUTLIER_QUANTILE
) -> DataFrame:
    """Return orders with revenue strictly above the exact `q` quantile, which is included as `threshold`."""
    threshold = _revenue_histogram(fact).agg(from_cents(quantile("cents", q))).scalar()
    with_threshold = fact.select(
        "order_id", "Total_Revenue", threshold.alias("threshold")
    )
    return with_threshold.filter(col("Total_Revenue") > col("threshold"))


@reads_columns("order_id", "Total_Revenue", "Days_To_Ship", "Is_Late")
def anomaly_summary(
    fact: DataFrame,
    q: float = REVENUE_OUTLIER_QUANTILE,
    slow_ship_days: int = SLOW_SHIP_DAYS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Summarize table shape, revenue outliers, slow or negative approval times, late orders and duplicate ids.

    Returns a single row. Checks on missing columns are skipped. Pass `counted` to reuse the table's
    `compute_audit_counts` result.
    """
    aggregates = [
        (
            compute_audit_counts(fact, slow_ship_days) if counted is None else counted
        ).drop("filled")
    ]
    metrics = ["n_rows", lit(len(fact.columns)).alias("n_columns")]

    def with_percentage(count_col: str, pct_col: str) -> list:
        return [count_col, percent(count_col, "n_rows", digits=2).alias(pct_col)]

    if "Total_Revenue" in fact.columns:
        threshold = from_cents(round_to_long(quantile("cents", q))).alias(
            "revenue_threshold"
        )
        outlier_count = count_above_quantile(q).alias("n_revenue_outliers")
        aggregates.append(_revenue_histogram(fact).agg(threshold, outlier_count))
        metrics += [
            "revenue_threshold",
            *with_percentage("n_revenue_outliers", "revenue_outlier_pct"),
        ]
    if "Days_To_Ship" in fact.columns:
        metrics += [*with_percentage("n_slow_ship", "slow_ship_pct"), "n_negative_ship"]
    if "Is_Late" in fact.columns:
        metrics += with_percentage("n_late", "late_pct")
    if "order_id" in fact.columns:
        aggregates.append(
            fact.select("order_id").distinct().agg(count("*").alias("n_ids"))
        )
        metrics.append((col("n_rows") - col("n_ids")).alias("n_duplicate_ids"))
    return combine_single_rows(aggregates).select(*metrics)


@reads_columns("order_id", "Days_To_Ship", "Is_Late")
def anomalous_orders(
    fact: DataFrame, slow_ship_days: int = SLOW_SHIP_DAYS
) -> DataFrame:
    """Return one row per order and `anomaly`, with the row count it contributes to `anomaly_summary`.

    Revenue outliers are listed separately by `revenue_outlier_orders`.
    """
    anomalies = {
        "slow_ship": count_if(col("Days_To_Ship") > slow_ship_days),
        "negative_ship": count_if(col("Days_To_Ship") < 0),
        "late": count_if(col("Is_Late") == 1),
        "duplicate_id": count("*") - 1,
    }
    per_order = fact.groupBy("order_id").agg(*alias_columns(anomalies))
    return per_order.unpivot("order_id", list(anomalies), "anomaly", "n_rows").filter(
        col("n_rows") > 0
    )
