"""Jobs that export tables for downstream tools and teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from orderlens.parallel import run_concurrently
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY, date_dimension, date_spine
from orderlens.plans.dashboard import sample_extract
from orderlens.plans.source_checks import with_timestamp_violations
from orderlens.sources.csv_files import read_csv, write_csv
from orderlens.storage.scratch import checkpoint, save_table


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as CSV, overwriting `folder`, and return the data read back from those files."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, dict(df.dtypes))


def export_calendar(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> None:
    """Write the date dimension as CSV, for use as the time axis of a BI tool."""
    write_csv(date_dimension(date_spine(spark, start_date, end_date)), folder)


def export_sample(fact_df: DataFrame, folder: str) -> DataFrame:
    """Write a weighted sample of orders as CSV for a desktop dashboard, and return the sample."""
    sample_df = checkpoint(sample_extract(fact_df))
    write_csv(sample_df, folder)
    return sample_df


def quarantine_orders(
    orders_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate order timestamps, split the orders into `clean` and `quarantine`, and return both saved tables.

    Each row is written unchanged to exactly one table. Quarantined rows also list their violations in `rules`.
    """
    validated_df = with_timestamp_violations(orders_df)
    is_valid = size("rules") == 0
    clean_df, quarantine_df = run_concurrently(
        orders_df.sparkSession,
        lambda: save_table(
            validated_df.filter(is_valid).drop("rules"), f"{output_dir}/clean"
        ),
        lambda: save_table(validated_df.filter(~is_valid), f"{output_dir}/quarantine"),
    )
    return clean_df, quarantine_df
