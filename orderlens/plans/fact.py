"""The order fact table: one denormalized row per sale, used by every report."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number

from orderlens.functions.columns import alias_columns
from orderlens.functions.measures import total
from orderlens.functions.times import month_index
from orderlens.operators.joins import union_by_name
from orderlens.operators.skew import skew_join, with_padding
from orderlens.plans.orders import filter_sales, with_measures
from orderlens.plans.summaries import (
    ITEM_SUMMARY,
    PAYMENT_SUMMARY,
    REVIEW_SUMMARY,
    summarise,
)
from orderlens.sources.schemas import CATEGORY_COLUMN, FACT_COLUMNS, SOURCE_SCHEMAS
from orderlens.sources.tables import Tables, override_tables

# Default for products with a null category.
UNCATEGORIZED = "uncategorized"

FACT_SOURCES = tuple(name for name in SOURCE_SCHEMAS if name != "geolocation")
PURCHASE_MONTH_COLUMNS = ("Purchase_Year", "Purchase_Month_Num")
CUSTOMER_COLUMNS = (
    "customer_state",
    "customer_city",
    "customer_unique_id",
    "customer_zip_code_prefix",
)
PRODUCT_COLUMNS = (CATEGORY_COLUMN, "product_weight_g", "product_volume_cm3")
SELLER_COLUMNS = ("seller_state", "seller_city", "seller_zip_code_prefix")

# Dimension tables in join order: table name -> (join key, columns provided).
_LOOKUPS = {
    "market_customers": ("customer_id", CUSTOMER_COLUMNS),
    "products": ("product_id", (*PRODUCT_COLUMNS, "original_category")),
    "sellers": ("seller_id", SELLER_COLUMNS),
}

Analysis = TypeVar("Analysis", bound=Callable[..., DataFrame])


def reads_columns(*columns: str) -> Callable[[Analysis], Analysis]:
    """Record the fact columns that an analysis requires in `analysis.columns`.

    Reports use them to skip analyses whose columns are missing from a stored fact table, and queries use them
    to build only the required columns.
    """

    def decorator(analysis: Analysis) -> Analysis:
        analysis.columns = columns
        return analysis

    return decorator


def purchase_month() -> Column:
    """Return the `month_index` of a fact row's purchase month."""
    return month_index(*PURCHASE_MONTH_COLUMNS)


def aggregate_by_purchase_month(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the aggregates for each purchase `month` that has orders.

    Rows with no purchase date are dropped after aggregation, because filtering first would parse every purchase
    timestamp again.
    """
    monthly = fact.groupBy(purchase_month().alias("month")).agg(
        count("Purchase_Year").alias("_dated"), *aggregates
    )
    return monthly.filter(col("_dated") > 0).drop("_dated")


def _with_product_measures(products: DataFrame) -> DataFrame:
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    original_category = coalesce("product_category_name", lit(UNCATEGORIZED))
    return products.withColumns(
        {"original_category": original_category, "product_volume_cm3": volume}
    )


def _with_english_category(tables: Tables, df: DataFrame) -> DataFrame:
    translated = skew_join(df, tables["category_translation"], "product_category_name")
    return translated.withColumn(
        CATEGORY_COLUMN, coalesce(CATEGORY_COLUMN, "original_category")
    )


def product_dimension(tables: Tables) -> DataFrame:
    """Return each product's weight, volume and English category, falling back to the original, then `UNCATEGORIZED`."""
    return _with_english_category(
        tables, _with_product_measures(tables["products"])
    ).select("product_id", *PRODUCT_COLUMNS)


def with_product(tables: Tables, df: DataFrame) -> DataFrame:
    """Add the `product_dimension` columns by joining on `product_id`. They are null for unmatched products.

    The two source tables are joined to `df` one at a time because the planner knows their sizes. It would
    overestimate the size of the pre-joined dimension and shuffle `df` even when a broadcast join would work.
    """
    enriched = _with_english_category(
        tables, skew_join(df, _with_product_measures(tables["products"]), "product_id")
    )
    return enriched.select(*df.columns, *PRODUCT_COLUMNS)


def enrich_orders(
    tables: Tables, orders: DataFrame, columns: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Build the requested `order_fact` columns for the given orders, regardless of status.

    With `distinct`, rows are deduplicated before the joins and the `copies` column holds their original count.

    No join uses a broadcast hint, because every dimension grows with the business. Spark broadcasts the ones
    it measures as small. For the others, rows with a hot or missing join key are spread across many tasks.

    Each non-broadcast join shuffles its input, so it runs where the rows are narrowest: customers are joined to the
    orders, and products and sellers to the summaries. The two sides are joined last, so no join shuffles full-width rows.
    """
    required = set(columns)
    lookups = {
        source: key
        for source, (key, provided) in _LOOKUPS.items()
        if required.intersection(provided)
    }
    required.update(lookups.values())
    summaries = [
        summary
        for summary in (ITEM_SUMMARY, REVIEW_SUMMARY, PAYMENT_SUMMARY)
        if required.intersection(summary.columns)
    ]

    df = with_measures(with_padding(orders))
    if distinct:
        dedup_columns = [
            name for name in df.columns if name == "order_id" or name in required
        ]
        df = with_padding(df.groupBy(*dedup_columns).agg(count("*").alias("copies")))
    if "market_customers" in lookups:
        df = skew_join(df, tables["market_customers"], lookups.pop("market_customers"))
    if summaries:
        summary_df = summarise(tables, summaries)
        for source, key in lookups.items():
            dimension = (
                _with_product_measures(tables[source])
                if source == "products"
                else tables[source]
            )
            summary_df = skew_join(summary_df, dimension, key)
        df = skew_join(
            df,
            (
                _with_english_category(tables, summary_df)
                if CATEGORY_COLUMN in required
                else summary_df
            ),
            "order_id",
        )
    return df.select(*columns)


def order_fact(tables: Tables, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Build one row per sale with its delivery measures, line items, review, payments, customer, product and seller.

    Duplicate orders are preserved. Orders with no line items, review, payments or customer are kept, with nulls
    in those columns. All of an order's revenue is attributed to the category and seller of its first line item.

    Only the tables needed for `columns` are read. Besides the 31 stored columns, callers can request the parsed
    `ORDER_TIMES`, `product_id`, `original_category`, `customer_unique_id` and the two zip prefixes.
    """
    return enrich_orders(tables, filter_sales(tables["market_orders"]), columns)


def distinct_order_fact(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Build `order_fact` deduplicated to one row per `order_id`. The `copies` column holds the original row count."""
    return enrich_orders(
        tables, filter_sales(tables["market_orders"]), columns, distinct=True
    )


def sold_lines(tables: Tables, order_columns: Sequence[str] = ()) -> DataFrame:
    """Return each sold line item once, with its order's `copies` and the requested fact columns."""
    orders = distinct_order_fact(tables, ["order_id", "copies", *order_columns])
    return skew_join(tables["order_items"], orders, "order_id", "inner")


def _is_duplicate(key: str) -> Column:
    return row_number().over(Window.partitionBy(key).orderBy(key)) > 1


def fact_with_duplicate_flags(tables: Tables) -> DataFrame:
    """Build the fact table with one flag per lookup table, true on the extra rows caused by its duplicate join keys."""
    join_keys = {
        **{source: key for source, (key, _) in _LOOKUPS.items()},
        "category_translation": "product_category_name",
    }
    flagged = {
        source: tables[source].withColumn(f"extra_{source}", _is_duplicate(key))
        for source, key in join_keys.items()
    }
    return order_fact(
        override_tables(tables, **flagged),
        [*FACT_COLUMNS, *(f"extra_{source}" for source in join_keys)],
    )


def join_stage_counts() -> dict[str, Column]:
    """Return aggregates over `fact_with_duplicate_flags` that count the rows after each join stage.

    Each count excludes rows added by later joins. Line items, reviews and payments are reduced to one row per
    order, so joining them cannot change the count.
    """

    def count_rows_before(*sources: str) -> Column:
        return count("*") - count_if(
            reduce(or_, (col(f"extra_{source}") for source in sources))
        )

    products_onward = ("products", "category_translation", "sellers")
    customers_onward = ("market_customers", *products_onward)
    return {
        **dict.fromkeys(
            ("02_orders_filtered", "10_after_items_join"),
            count_rows_before(*customers_onward),
        ),
        **dict.fromkeys(
            ("11_after_customers_join", "12_after_reviews_join"),
            count_rows_before(*products_onward),
        ),
        "13_after_products_join": count_rows_before("sellers"),
        **dict.fromkeys(
            (
                "14_after_sellers_join",
                "15_after_payments_join",
                "16_tbl_analytics_final",
            ),
            count("*"),
        ),
    }


def _count_stage_rows(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    return df.agg(*alias_columns(count_exprs)).unpivot(
        [], list(count_exprs), "stage", "n_rows"
    )


def source_stage_counts(tables: Tables) -> DataFrame:
    """Count the rows at each of the eight stages before the joins."""
    summary_counts = {
        "03_items_raw": total(ITEM_SUMMARY.row_count),
        "04_items_grouped": count(ITEM_SUMMARY.row_count),
        "06_reviews_raw": total(REVIEW_SUMMARY.row_count),
        "07_reviews_deduped": count(REVIEW_SUMMARY.row_count),
        "08_payments_raw": total(PAYMENT_SUMMARY.row_count),
        "09_payments_processed": count(PAYMENT_SUMMARY.row_count),
    }
    stage_counts = [
        _count_stage_rows(tables["market_orders"], {"01_orders_raw": count("*")}),
        _count_stage_rows(tables["products"], {"05_products_raw": count("*")}),
        _count_stage_rows(
            summarise(tables, (ITEM_SUMMARY, REVIEW_SUMMARY, PAYMENT_SUMMARY)),
            summary_counts,
        ),
    ]
    return union_by_name(stage_counts)


def stage_row_counts(tables: Tables) -> DataFrame:
    """Count the rows at sixteen stages of the fact table build, to show where rows are dropped or duplicated."""
    return source_stage_counts(tables).union(
        _count_stage_rows(fact_with_duplicate_flags(tables), join_stage_counts())
    )
