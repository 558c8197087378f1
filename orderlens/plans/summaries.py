"""Aggregation of line items, reviews and payments to one row per order.

Every metric is built from a sum, count, min or max, including the first product and the latest review. This
allows partial aggregation before the shuffle, however many rows an order has, and lets the three sources
share a single aggregation instead of needing three aggregations and two joins.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderlens.functions.columns import alias_columns, nulls_last_key
from orderlens.functions.exact import BASIS_POINTS_PER_UNIT, to_cents, from_cents
from orderlens.functions.measures import rounded_mean
from orderlens.functions.rules import (
    freight_share_bps,
    line_revenue_cents,
    satisfaction_label,
)
from orderlens.functions.times import parse_timestamp
from orderlens.operators.joins import union_by_name
from orderlens.sources.tables import Tables


@dataclass(frozen=True)
class SummarySpec:
    """Defines how a source is aggregated to `columns`: row-level expressions (`contributions`) and their aggregates.

    The aggregates are null for an order that has no rows in the source.
    """

    source: str
    columns: tuple[str, ...]
    contributions: Callable[[], dict[str, Column]]
    aggregates: Callable[[], dict[str, Column]]

    @property
    def row_count(self) -> str:
        """Name of the column holding an order's source row count. The count is null if the order has no rows."""
        return f"n_{self.source}"


def _line_contributions() -> dict[str, Column]:
    revenue_cents = line_revenue_cents()
    freight_cents = to_cents("freight_value")
    product_sort_key = nulls_last_key(line="order_item_id", id="product_id")
    seller_sort_key = nulls_last_key(
        line="order_item_id", product="product_id", id="seller_id"
    )
    return {
        "line_revenue": revenue_cents,
        "line_is_numbered": col("order_item_id").isNotNull().cast("int"),
        "line_freight": coalesce(freight_cents, lit(0)),
        "line_price": to_cents("price"),
        "line_freight_share": freight_share_bps(freight_cents, revenue_cents),
        "line_product": when(col("product_id").isNotNull(), product_sort_key),
        "line_seller": when(col("seller_id").isNotNull(), seller_sort_key),
    }


def _line_aggregates() -> dict[str, Column]:
    return {
        "Total_Revenue": from_cents(F.sum("line_revenue")),
        "Total_Items": F.sum("line_is_numbered"),
        "Total_Freight": from_cents(F.sum("line_freight")),
        "Avg_Item_Price": from_cents(rounded_mean("line_price")),
        "Freight_Ratio": rounded_mean("line_freight_share") / BASIS_POINTS_PER_UNIT,
        "product_id": F.min("line_product")["id"],
        "seller_id": F.min("line_seller")["id"],
    }


def _review_contributions() -> dict[str, Column]:
    # Nulls sort first within a struct, so max() prefers a non-null date or score.
    return {
        "review": struct(
            parse_timestamp("review_creation_date").alias("created_at"), "review_score"
        )
    }


def _review_aggregates() -> dict[str, Column]:
    latest_score = F.max("review")["review_score"]
    return {
        "review_score": latest_score,
        "Satisfaction_Label": satisfaction_label(latest_score),
    }


def _payment_contributions() -> dict[str, Column]:
    payment_cents = to_cents("payment_value")
    return {
        "paid": coalesce(payment_cents, lit(0)),
        "payment": nulls_last_key(
            largest=-payment_cents,
            type="payment_type",
            installments="payment_installments",
        ),
    }


def _payment_aggregates() -> dict[str, Column]:
    largest_payment = F.min("payment")
    return {
        "payment_type": largest_payment["type"],
        "payment_installments": largest_payment["installments"],
        "payment_value": from_cents(F.sum("paid")),
    }


ITEM_SUMMARY = SummarySpec(
    "order_items",
    (
        "Total_Revenue",
        "Total_Items",
        "Total_Freight",
        "Avg_Item_Price",
        "Freight_Ratio",
        "product_id",
        "seller_id",
    ),
    _line_contributions,
    _line_aggregates,
)
REVIEW_SUMMARY = SummarySpec(
    "order_reviews",
    ("review_score", "Satisfaction_Label"),
    _review_contributions,
    _review_aggregates,
)
PAYMENT_SUMMARY = SummarySpec(
    "order_payments",
    ("payment_type", "payment_installments", "payment_value"),
    _payment_contributions,
    _payment_aggregates,
)


def summarise(tables: Tables, specs: Iterable[SummarySpec]) -> DataFrame:
    """Return one row per `order_id` found in any source, with each spec's output columns and row count."""
    input_dfs, agg_exprs = [], {}
    for spec in specs:
        row_exprs = {**spec.contributions(), spec.row_count: lit(1)}
        input_dfs.append(
            tables[spec.source].select("order_id", *alias_columns(row_exprs))
        )
        agg_exprs |= {**spec.aggregates(), spec.row_count: F.sum(spec.row_count)}
    return union_by_name(input_dfs).groupBy("order_id").agg(*alias_columns(agg_exprs))


def _summarise_one(df: DataFrame, spec: SummarySpec) -> DataFrame:
    return summarise({spec.source: df}, [spec]).select("order_id", *spec.columns)


def item_rollup(items: DataFrame) -> DataFrame:
    """Return each order's revenue, freight, averages, and first product and seller.

    Revenue includes freight. `Freight_Ratio` is the mean of the rounded line item ratios, not the ratio of the
    totals. Product and seller are each the first non-null value by line number, so they can come from
    different line items.
    """
    return _summarise_one(items, ITEM_SUMMARY)


def latest_review(reviews: DataFrame) -> DataFrame:
    """Return the score and satisfaction label of each order's latest review, breaking ties by highest score."""
    return _summarise_one(reviews, REVIEW_SUMMARY)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Return each order's total paid, with the type and installments of its largest single payment.

    Ties are broken by payment type in ascending order, then by fewest installments.
    """
    return _summarise_one(payments, PAYMENT_SUMMARY)
