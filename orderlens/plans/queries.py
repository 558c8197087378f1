"""Entry points that run each analysis from a SparkSession and a directory of marketplace Parquet tables.

Each query builds only the order fact columns it needs. To analyse a persisted fact table or tables from another
source, call the underlying functions directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.plans import (
    audit,
    buyers,
    calendar,
    categories,
    dashboard,
    estimates,
    fact,
    insights,
    locations,
    logistics,
    orders,
    sellers,
    source_checks,
    summaries,
    updates,
)
from orderlens.sources.schemas import FACT_COLUMNS
from orderlens.sources.tables import ParquetTables
from orderlens.storage.scratch import checkpoint

# Default dashboard filters: slow deliveries of 2018 orders to the two largest states, paid by card or voucher.
DEFAULT_SELECTION = {
    "Purchase_Year": [2018],
    "customer_state": ["XA", "XB"],
    "payment_type": ["credit_card", "voucher"],
    "Delivery_Speed_Bucket": ["Slow", "Very Slow"],
}


def build_fact_for(
    analysis: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the order fact table with only the columns the analysis reads."""
    return fact.order_fact(ParquetTables(spark, data_dir), analysis.columns)


def run_analysis(
    analysis: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run an analysis on the order fact table built from `data_dir`."""
    return analysis(build_fact_for(analysis, spark, data_dir))


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31-column fact table: one row per sale with item, customer, review, product, seller and payment data."""
    return fact.order_fact(ParquetTables(spark, data_dir))


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date parts, delivery metrics, late flag and speed bucket for each sale."""
    return orders.order_kpis(ParquetTables(spark, data_dir)["market_orders"])


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue, freight, averages, and first product and seller."""
    return summaries.item_rollup(ParquetTables(spark, data_dir)["order_items"])


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review score and satisfaction label for each order."""
    return summaries.latest_review(ParquetTables(spark, data_dir)["order_reviews"])


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total paid, with the type and installments of its largest payment."""
    return summaries.payment_summary(ParquetTables(spark, data_dir)["order_payments"])


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with English category name, weight and volume."""
    return fact.product_dimension(ParquetTables(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each of the sixteen stages of the fact table build."""
    return fact.stage_row_counts(ParquetTables(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the months from the first purchase to the last estimated or actual delivery."""
    return calendar.date_dimension(
        calendar.order_date_spine(ParquetTables(spark, data_dir)["market_orders"])
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the status transition that the pending updates would apply."""
    tables = ParquetTables(spark, data_dir)
    return updates.order_status_transitions(
        tables["market_orders"], tables["order_updates"]
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate and its severity for each fact column."""
    return run_analysis(audit.null_profile, spark, data_dir)


def monthly_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly null rate for each fact column."""
    return run_analysis(audit.monthly_null_drift, spark, data_dir)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the fact table's four categorical columns."""
    return run_analysis(audit.category_profile, spark, data_dir)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum, mean and exact median of the fact table's four main measures."""
    return run_analysis(audit.numeric_profile, spark, data_dir)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fact table's shape, revenue outliers, approval anomalies, late orders and duplicate IDs."""
    # Only the four checked columns are built, so override n_columns to report the full fact table's shape.
    return run_analysis(audit.anomaly_summary, spark, data_dir).withColumn(
        "n_columns", lit(len(FACT_COLUMNS))
    )


def revenue_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with revenue above the exact 99th percentile."""
    return audit.revenue_outlier_orders(
        checkpoint(build_fact_for(audit.revenue_outlier_orders, spark, data_dir))
    )


def anomalous_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with slow or invalid approval times, late deliveries or duplicate IDs."""
    return run_analysis(audit.anomalous_orders, spark, data_dir)


def source_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and exact duplicate rows in each of the nine sources."""
    return source_checks.source_duplicate_keys(ParquetTables(spark, data_dir))


def source_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan keys for each foreign key relationship between sources."""
    return source_checks.source_orphan_keys(ParquetTables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not reconcile with their line items."""
    return source_checks.payment_reconciliation(ParquetTables(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer states by order count, with their mean review scores."""
    return run_analysis(insights.top_states, spark, data_dir)


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of deliveries that arrived by the estimated delivery time."""
    return run_analysis(insights.on_time_rate, spark, data_dir)


def on_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by on-time rate."""
    return run_analysis(insights.on_time_by_category, spark, data_dir)


def ship_speed_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest and ten slowest seller states by shipping speed."""
    return run_analysis(insights.ship_speed_by_seller_state, spark, data_dir)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return run_analysis(insights.revenue_by_category, spark, data_dir)


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest late delivery rate."""
    return run_analysis(insights.late_rate_by_category, spark, data_dir)


def review_late_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between late delivery and review score."""
    return run_analysis(insights.review_late_correlation, spark, data_dir)


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score for on-time and late orders."""
    return run_analysis(insights.review_by_lateness, spark, data_dir)


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and mean order value by primary payment type."""
    return run_analysis(insights.payment_breakdown, spark, data_dir)


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase month and flag the peak month."""
    return run_analysis(insights.monthly_orders, spark, data_dir)


def freight_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest freight-to-revenue ratio."""
    return run_analysis(insights.freight_by_category, spark, data_dir)


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of deliveries in each speed bucket."""
    return run_analysis(insights.speed_distribution, spark, data_dir)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline KPIs."""
    return run_analysis(dashboard.kpi_summary, spark, data_dir)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by purchase month with a running total."""
    return run_analysis(dashboard.revenue_trend, spark, data_dir)


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer state's order count and share of all orders."""
    return run_analysis(dashboard.orders_by_state, spark, data_dir)


def slice_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fact table by the dashboard's `DEFAULT_SELECTION`."""
    return dashboard.slice_fact(order_fact(spark, data_dir), DEFAULT_SELECTION)


def state_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of revenue by customer state and payment type."""
    return run_analysis(dashboard.state_payment_pivot, spark, data_dir)


def geography_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order count and revenue by state and city, with a grand total."""
    return run_analysis(dashboard.geography_subtotals, spark, data_dir)


def daily_calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue for every calendar day, with a seven-day moving average."""
    return run_analysis(dashboard.daily_calendar_revenue, spark, data_dir)


def category_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's late rate versus the platform rate, with its revenue and review scores."""
    return run_analysis(categories.category_risk_scorecard, spark, data_dir)


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of canceled or unavailable orders in each category."""
    return categories.cancellation_rate_by_category(ParquetTables(spark, data_dir))


def category_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in category revenue caused by attributing each order to its first product."""
    return categories.category_revenue_attribution(ParquetTables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category."""
    return categories.top_products_per_category(ParquetTables(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return categories.products_bought_together(ParquetTables(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's volume, revenue, missed shipping deadlines, late rate and mean review score."""
    return sellers.seller_scorecard(ParquetTables(spark, data_dir))


def seller_trailing_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 30-day late rate for each seller and delivery date."""
    return run_analysis(sellers.seller_trailing_late_rate, spark, data_dir)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with cumulative revenue share."""
    return run_analysis(sellers.seller_revenue_concentration, spark, data_dir)


def seller_catalog_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into connected components based on shared products."""
    return sellers.seller_catalog_groups(ParquetTables(spark, data_dir)["order_items"])


def growth_vs_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order growth alongside the change in late rate."""
    return run_analysis(logistics.growth_vs_lateness, spark, data_dir)


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late rates by lane (seller state to customer state)."""
    return run_analysis(logistics.delivery_lane_performance, spark, data_dir)


def delivery_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time into approval, seller and carrier stages for on-time and late orders."""
    return run_analysis(logistics.delivery_stage_breakdown, spark, data_dir)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders at the end of each day."""
    return run_analysis(logistics.daily_open_backlog, spark, data_dir)


def review_by_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores by the number of days a delivery was early or late."""
    return run_analysis(logistics.review_by_delay_days, spark, data_dir)


def state_satisfaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each state's review score gap is explained by late deliveries."""
    return run_analysis(logistics.state_satisfaction_gap, spark, data_dir)


def shipping_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and late rate by seller-to-customer distance."""
    return logistics.shipping_distance_profile(ParquetTables(spark, data_dir))


def zip_prefix_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outlier-resistant location, city and state per zip prefix."""
    return locations.zip_prefix_locations(ParquetTables(spark, data_dir)["geolocation"])


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention for cohorts defined by first purchase month."""
    return run_analysis(buyers.buyer_cohort_retention, spark, data_dir)


def repeat_rate_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate by whether the buyer's first delivery was on time or late."""
    return run_analysis(buyers.repeat_rate_by_first_delivery, spark, data_dir)


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and mean order value by payment type and number of installments."""
    return run_analysis(buyers.installment_profile, spark, data_dir)


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.buyer_value_scores(ParquetTables(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of revenue, delivery days and days to approval."""
    return run_analysis(estimates.approx_numeric_quantiles, spark, data_dir)


def approx_category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 99th percentile of revenue per category, and the orders above it."""
    return estimates.approx_category_outliers(
        checkpoint(build_fact_for(estimates.approx_category_outliers, spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts by state and month, with subtotals."""
    return run_analysis(estimates.approx_distinct_buyers, spark, data_dir)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sellers and products (heavy hitters) in the line items, with approximate counts."""
    return estimates.approx_heavy_keys(ParquetTables(spark, data_dir)["order_items"])
