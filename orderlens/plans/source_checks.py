"""Data quality checks on the raw exports, used to trace audit findings back to their source."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from orderlens.functions.exact import to_cents, from_cents
from orderlens.functions.measures import total
from orderlens.operators.joins import union_by_name
from orderlens.plans.fact import distinct_order_fact
from orderlens.plans.orders import ORDER_TIMES, with_parsed_timestamps
from orderlens.sources.catalog import Source
from orderlens.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from orderlens.sources.tables import Tables

# Maps each join key to the (from_table, to_table) relationships that use it.
FOREIGN_KEYS = {
    "order_id": (
        ("order_items", "market_orders"),
        ("order_payments", "market_orders"),
        ("order_reviews", "market_orders"),
        ("market_orders", "order_items"),
        ("market_orders", "order_payments"),
        ("market_orders", "order_reviews"),
    ),
    "customer_id": (("market_orders", "market_customers"),),
    "product_id": (("order_items", "products"),),
    "seller_id": (("order_items", "sellers"),),
    "product_category_name": (("products", "category_translation"),),
}


def _profile_source(source: Source) -> DataFrame:
    columns = source.fields.columns
    null_counts = array(
        *(count_if(source.given(column).isNull()) for column in columns)
    )
    counts_df = source.fields.agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(columns), null_counts).alias("nulls"),
    )
    return counts_df.select(
        "n_rows", explode("nulls").alias("column_name", "n_null")
    ).select(
        lit(source.name).alias("source"),
        "column_name",
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        "n_null",
    )


def source_catalog(sources: Iterable[Source]) -> DataFrame:
    """Return row and column counts per source, and null counts per column, including undeclared columns."""
    return union_by_name(map(_profile_source, sources))


def _count_duplicates(name: str, df: DataFrame) -> DataFrame:
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts_df = row_counts_df.groupBy(*SOURCE_KEYS[name]).agg(
        F.sum("copies").alias("rows"), count("*").alias("variants")
    )
    return key_counts_df.agg(
        lit(name).alias("source"),
        total("rows").alias("n_rows"),
        (total("rows") - count("*")).alias("n_duplicate_keys"),
        (total("rows") - total("variants")).alias("n_duplicate_rows"),
        coalesce(F.max("rows"), lit(0)).alias("max_rows_per_key"),
    )


def source_duplicate_keys(tables: Tables) -> DataFrame:
    """Count duplicate-key rows per source, and how many of those are exact duplicates. Nulls compare as equal."""
    return union_by_name(
        _count_duplicates(name, tables[name]) for name in SOURCE_SCHEMAS
    )


def _foreign_key_metrics(key: str, from_table: str, to_table: str) -> Column:
    row_count = col(from_table)
    is_orphan = col(key).isNotNull() & (row_count > 0) & (col(to_table) == 0)
    return struct(
        lit(from_table).alias("from_table"),
        lit(to_table).alias("to_table"),
        total(row_count).alias("n_rows"),
        total(when(col(key).isNull(), row_count)).alias("n_null_keys"),
        total(when(is_orphan, row_count)).alias("n_orphan_rows"),
        count_if(is_orphan).alias("n_orphan_keys"),
    )


def _count_orphans(tables: Tables, key: str) -> DataFrame:
    table_names = sorted(
        {name for relationship in FOREIGN_KEYS[key] for name in relationship}
    )
    keys_df = union_by_name(
        tables[name].select(key, lit(name).alias("table")) for name in table_names
    )
    key_counts_df = keys_df.groupBy(key).agg(
        *(count_if(col("table") == name).alias(name) for name in table_names)
    )
    metrics = array(
        *(
            _foreign_key_metrics(key, *relationship)
            for relationship in FOREIGN_KEYS[key]
        )
    )
    return key_counts_df.agg(metrics.alias("links")).select(inline("links"))


def source_orphan_keys(tables: Tables) -> DataFrame:
    """Check referential integrity by counting rows with null or orphan keys for each foreign key relationship.

    Counting rows per key value and table covers all relationships on a key in one aggregation, without a join.
    """
    return union_by_name(_count_orphans(tables, key) for key in FOREIGN_KEYS)


def with_timestamp_violations(orders: DataFrame) -> DataFrame:
    """Add a `rules` column listing the timestamp rules each order violates; empty for a valid order."""
    parse_failures = [
        col(raw_col).isNotNull() & col(parsed_col).isNull()
        for parsed_col, raw_col in ORDER_TIMES.items()
    ]
    rules = {
        "unreadable_time": greatest(*parse_failures),
        "missing_purchase": col("purchased_at").isNull(),
        "missing_delivery": (col("order_status") == "delivered")
        & col("delivered_at").isNull(),
        "approved_before_purchase": col("approved_at") < col("purchased_at"),
        "carrier_before_approval": col("handed_over_at") < col("approved_at"),
        "delivered_before_carrier": col("delivered_at") < col("handed_over_at"),
    }
    violations = array_remove(
        array(
            *(
                when(is_violated, name).otherwise("")
                for name, is_violated in rules.items()
            )
        ),
        "",
    )
    # The explode blocks predicate pushdown, so a later filter on `rules` does not re-parse timestamps for every rule.
    return with_parsed_timestamps(orders).select(
        *orders.columns, explode(array(violations)).alias("rules")
    )


def payment_reconciliation(tables: Tables, tolerance_cents: int = 1) -> DataFrame:
    """Return sales that lack line items or payments, or whose payments differ from revenue beyond the tolerance."""
    orders_df = distinct_order_fact(
        tables, ["order_id", "Total_Revenue", "payment_value"]
    )
    diff_cents = to_cents("payment_value") - to_cents("Total_Revenue")
    outcome = (
        when(col("Total_Revenue").isNull(), "no_lines")
        .when(col("payment_value").isNull(), "no_payments")
        .when(diff_cents > tolerance_cents, "overpaid")
        .when(diff_cents < -tolerance_cents, "underpaid")
    )
    return orders_df.withColumns(
        {"difference": from_cents(diff_cents), "outcome": outcome}
    ).dropna(subset="outcome")
