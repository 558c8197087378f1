"""Entry points that run each batch job end to end on a directory of marketplace Parquet tables.

Each job writes to a new directory under `spark.checkpoint.dir` and returns the saved output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from orderlens.functions.measures import sum_money
from orderlens.functions.times import month_label
from orderlens.jobs import exports, incremental
from orderlens.jobs.dashboard_refresh import CARDS_TABLE, refresh_dashboard
from orderlens.jobs.full_refresh import FACT_STEP, FullRefresh
from orderlens.jobs.insight_report import run_insight_report
from orderlens.jobs.quality_report import run_quality_report
from orderlens.jobs.star_schema import denormalize_sales, publish_star_schema
from orderlens.operators.joins import union_by_name
from orderlens.plans.dashboard import sample_extract
from orderlens.plans.fact import order_fact, purchase_month
from orderlens.plans.queries import build_fact_for
from orderlens.plans.updates import version_history
from orderlens.sources.fact_store import read_fact, write_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import ParquetTables
from orderlens.storage.scratch import new_scratch_path, save_table


def _build_and_write_fact(spark: SparkSession, data_dir: str) -> str:
    fact_dir = new_scratch_path(spark, "order-fact")
    write_fact(order_fact(ParquetTables(spark, data_dir)), fact_dir)
    return fact_dir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, run the quality report and return one row per metric."""
    return run_quality_report(
        spark,
        _build_and_write_fact(spark, data_dir),
        new_scratch_path(spark, "quality-report"),
    )


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, run the insight report and return one row per metric."""
    return run_insight_report(
        spark,
        _build_and_write_fact(spark, data_dir),
        new_scratch_path(spark, "insight-report"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, refresh the dashboard tables and return the KPI cards for every slicer combination."""
    return refresh_dashboard(
        spark,
        _build_and_write_fact(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
    )[CARDS_TABLE]


def dashboard_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, refresh the dashboard tables and return the data for both charts."""
    tables = refresh_dashboard(
        spark,
        _build_and_write_fact(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
    )
    return union_by_name(
        df.select(lit(name).alias("chart"), "*")
        for name, df in tables.items()
        if name != CARDS_TABLE
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh through the fact step, resume it in a second attempt and return each step's status."""
    output_dir = new_scratch_path(spark, "full-refresh")
    FullRefresh(spark, data_dir, output_dir).run(last_step=FACT_STEP)
    resumed_refresh = FullRefresh(spark, data_dir, output_dir)
    resumed_refresh.run()
    return resumed_refresh.status()


def order_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, merge the order updates into it and return the updated table."""
    tables = ParquetTables(spark, data_dir)
    fact_dir = _build_and_write_fact(spark, data_dir)
    incremental.merge_updates(tables, tables["order_updates"], fact_dir)
    return read_fact(spark, fact_dir)


def order_fact_month_reload(
    spark: SparkSession, data_dir: str, month: str = "2018-09"
) -> DataFrame:
    """Write the fact table, reload one month partition from the updated orders and return totals for every month."""
    tables = ParquetTables(spark, data_dir)
    fact_dir = _build_and_write_fact(spark, data_dir)
    incremental.reload_month(tables, tables["order_updates"], fact_dir, month)
    return (
        read_fact(spark, fact_dir)
        .groupBy(month_label(purchase_month()).alias("Period"))
        .agg(
            count("*").alias("n_rows"),
            count("Total_Delivery_Days").alias("n_delivered"),
            count_if(col("Is_Late") == 1).alias("n_late"),
            sum_money("Total_Revenue").alias("Total_Revenue"),
        )
    )


def order_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders with invalid timestamps and return one row per order and violated rule."""
    orders_df = ParquetTables(spark, data_dir)["market_orders"]
    _, quarantine_df = exports.quarantine_orders(
        orders_df, new_scratch_path(spark, "quarantine")
    )
    return quarantine_df.select("order_id", explode("rules").alias("rule")).distinct()


def review_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews, including their free text, to CSV and read them back."""
    return exports.export_csv(
        ParquetTables(spark, data_dir)["order_reviews"],
        new_scratch_path(spark, "reviews-csv"),
    )


def dashboard_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a weighted sample of orders that covers every state, and return the saved sample."""
    return exports.export_sample(
        build_fact_for(sample_extract, spark, data_dir),
        new_scratch_path(spark, "sample-extract"),
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each order with its validity period, and return the saved history."""
    tables = ParquetTables(spark, data_dir)
    return save_table(
        version_history(tables["market_orders"], tables["order_updates"]),
        new_scratch_path(spark, "history"),
    )


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales star schema and return each line item joined to its date, product, seller and customer."""
    star_tables = publish_star_schema(
        ParquetTables(spark, data_dir), new_scratch_path(spark, "star-schema")
    )
    return denormalize_sales(star_tables).select(
        *("order_id", "order_item_id", "price", "freight_value", "Revenue", "Date"),
        *(
            "product_id",
            CATEGORY_COLUMN,
            "seller_id",
            "seller_state",
            "customer_id",
            "customer_unique_id",
            "customer_state",
        ),
    )
