"""Tests for the order fact table's business rules, using small inputs that are easy to verify by hand."""

from datetime import date

from orderlens.plans import audit, dashboard, insights
from orderlens.plans.calendar import date_dimension, date_spine
from orderlens.plans.fact import distinct_order_fact, order_fact, stage_row_counts
from orderlens.plans.orders import order_kpis
from orderlens.plans.summaries import item_rollup, latest_review, payment_summary
from orderlens.sources.schemas import CATEGORY_COLUMN, FACT_SCHEMA
from tests.support import assert_rows, create_df, create_marketplace

ORDER_ITEM_SCHEMA = "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double"


def test_order_delivered_on_estimated_date_is_late(spark):
    order = {
        "order_id": "a",
        "order_purchase_timestamp": "2017-01-01 10:00:00",
        "order_approved_at": "2017-01-01 09:00:00",
        "order_delivered_carrier_date": "2017-01-03 09:00:00",
        "order_delivered_customer_date": "2017-01-09 10:00:00",
        "order_estimated_delivery_date": "2017-01-09 00:00:00",
    }
    kpis_df = order_kpis(
        create_marketplace(spark, market_orders=[order])["market_orders"]
    )
    assert_rows(
        kpis_df, [("a", None, 2017, 1, "January", 1, 52, -1, 2, 8, 1, -1, "Normal")]
    )


def test_item_rollup(spark):
    items = [
        ("mean of ratios", 1, "p", "s", 90.0, 10.0),
        ("mean of ratios", 2, "a", "a", 10.0, 10.0),
        ("free", 1, "p", "s", 0.0, 0.0),
        ("no price", None, None, None, None, 5.0),
        ("first non-null", 1, None, "s1", 0.02, 0.0),
        ("first non-null", 2, "p2", "s0", 0.03, 0.0),
        ("first non-null", None, "p0", "s0", None, None),
    ]
    assert_rows(
        item_rollup(create_df(spark, ORDER_ITEM_SCHEMA, items)),
        [
            ("mean of ratios", 120.0, 2, 20.0, 50.0, 0.3, "p", "s"),
            ("free", 0.0, 1, 0.0, 0.0, None, "p", "s"),
            ("no price", 0.0, 0, 5.0, None, None, None, None),
            ("first non-null", 0.05, 2, 0.0, 0.02, 0.0, "p2", "s1"),
        ],
    )


def test_latest_review(spark):
    january = "2018-01-01 00:00:00"
    february = "2018-02-01 00:00:00"
    reviews = [
        *(
            ("latest", *review)
            for review in [(january, 5), (february, 2), (None, 4), ("soon", 5)]
        ),
        *(("tie", *review) for review in [(january, 2), (january, 4), (january, None)]),
        *(("unscored", *review) for review in [(january, 5), (february, None)]),
        *(("undated", *review) for review in [(None, -3), ("", None)]),
    ]
    assert_rows(
        latest_review(
            create_df(
                spark,
                "order_id string, review_creation_date string, review_score int",
                reviews,
            )
        ),
        [
            ("latest", 2, "Negative"),
            ("tie", 4, "Positive"),
            ("unscored", None, None),
            ("undated", -3, "Negative"),
        ],
    )


def test_payment_summary(spark):
    payments = [
        *(
            ("single", *payment)
            for payment in [
                ("voucher", 1, 30.0),
                ("voucher", 1, 30.0),
                ("credit_card", 3, 40.0),
            ]
        ),
        *(
            ("tie", *payment, 50.0)
            for payment in [("voucher", 1), ("boleto", None), ("boleto", 2), (None, 0)]
        ),
        *(
            ("refund", *payment)
            for payment in [("boleto", 1, None), (None, None, -2.5)]
        ),
        ("unknown", "boleto", 1, None),
    ]
    schema = "order_id string, payment_type string, payment_installments int, payment_value double"
    assert_rows(
        payment_summary(create_df(spark, schema, payments)),
        [
            ("single", "credit_card", 3, 100.0),
            ("tie", "boleto", 2, 200.0),
            ("refund", None, None, -2.5),
            ("unknown", "boleto", 1, 0.0),
        ],
    )


def test_unmatched_order_is_retained_with_nulls(spark):
    fact_df = order_fact(
        create_marketplace(
            spark, market_orders=[{"order_id": "a"}], order_reviews=[{"order_id": "a"}]
        )
    )
    assert dict(fact_df.dtypes) == FACT_SCHEMA and fact_df.columns == list(FACT_SCHEMA)
    assert_rows(fact_df, [("a", *[None] * 30)])


def test_category_fallback_applies_only_to_matched_products(spark):
    categories = {"translated": "chá", "untranslated": "Chá", "blank": None}
    ids = [*categories, "unlisted"]
    tables = create_marketplace(
        spark,
        market_orders=[{"order_id": name} for name in ids],
        order_items=[{"order_id": name, "product_id": name} for name in ids],
        products=[
            {"product_id": name, "product_category_name": category}
            for name, category in categories.items()
        ],
        category_translation=[{"product_category_name": "chá", CATEGORY_COLUMN: "tea"}],
    )
    assert_rows(
        order_fact(tables, ["order_id", CATEGORY_COLUMN]),
        zip(ids, ["tea", "Chá", "uncategorized", None]),
    )


def test_fact_projection_requires_only_referenced_tables(spark):
    review = {"order_id": "a", "review_score": 4}
    tables = create_marketplace(
        spark, market_orders=[{"order_id": "a"}] * 2, order_reviews=[review]
    )
    required_tables = {
        name: tables[name] for name in ("market_orders", "order_reviews")
    }
    assert_rows(order_fact(required_tables, ["review_score"]), [(4,), (4,)])
    assert_rows(
        distinct_order_fact(required_tables, ["review_score", "copies"]), [(4, 2)]
    )


def test_stage_counts_show_join_fanout_from_duplicate_keys(spark):
    tables = create_marketplace(
        spark,
        market_orders=[
            {"order_id": "a", "customer_id": "c"},
            {"order_id": "b", "order_status": "canceled"},
        ],
        order_items=[{"order_id": "a", "seller_id": "s"}] * 4,
        market_customers=[{"customer_id": "c"}] * 2,
        sellers=[{"seller_id": "s"}] * 3,
    )
    counts = [n_rows for _, n_rows in sorted(stage_row_counts(tables).collect())]
    assert counts == [2, 1, 4, 1, 0, 0, 0, 0, 0, 1, 2, 2, 2, 6, 6, 6]


def test_null_severity_uses_rounded_percentage(spark):
    null_counts = {
        "none": 0,
        "rounds_to_zero": 1,
        "rounds_to_five": 1001,
        "above_five": 1002,
    }
    df = spark.range(20_000).selectExpr(
        *(f"if(id < {n}, null, '') as {name}" for name, n in null_counts.items())
    )
    null_pcts = [0.0, 0.0, 5.0, 5.01]
    severities = ["ok", "ok", "warn", "flag"]
    assert_rows(
        audit.null_profile(df),
        zip(null_counts, null_counts.values(), null_pcts, severities),
    )


def test_anomaly_summary_interpolates_percentile_and_skips_checks_on_missing_columns(
    spark,
):
    rows = zip(["a", "a", None, None, "b"], [1.0, 2.0, 3.0, 10.0, None])
    summary_df = audit.anomaly_summary(
        create_df(spark, "order_id string, Total_Revenue double", rows)
    )
    assert summary_df.first().asDict() == {
        "n_rows": 5,
        "n_columns": 2,
        "revenue_threshold": 9.79,
        "n_revenue_outliers": 1,
        "revenue_outlier_pct": 20.0,
        "n_duplicate_ids": 2,
    }


def test_late_rates_are_rounded_before_ranking_and_freight_after(spark):
    late_df = spark.range(60_002).selectExpr(
        f"if(id < 30002, 'a', 'b') {CATEGORY_COLUMN}", "int(id % 30002 < 3000) Is_Late"
    )
    assert insights.late_rate_by_category(late_df, k=1).first()[CATEGORY_COLUMN] == "a"

    ratios = [("a", 0.1), ("b", 0.1), ("b", 0.1), ("b", 0.1001), ("c", None)]
    freight_df = insights.freight_by_category(
        create_df(spark, f"{CATEGORY_COLUMN} string, Freight_Ratio double", ratios)
    )
    assert_rows(freight_df, [("b", 10.0, 1), ("a", 10.0, 2), ("c", None, 3)])


def test_empty_slicer_selection_returns_no_rows(spark):
    df = create_df(spark, "state string", [("XA",), ("xa",), (None,)])
    assert dashboard.slice_fact(df, {}).count() == 3
    assert dashboard.slice_fact(df, {"state": []}).count() == 0
    assert_rows(dashboard.slice_fact(df, {"state": ["XA", None]}), [("XA",)])


def test_default_date_dimension(spark):
    calendar_df = date_dimension(date_spine(spark))
    totals_df = calendar_df.selectExpr(
        "count(*)", "sum(Is_Weekend)", "sum(Is_Month_Start)", "sum(Is_Month_End)"
    )
    assert_rows(totals_df, [(791, 226, 26, 26)])
    new_year_row = (
        "2017-01-01",
        2017,
        1,
        "January",
        1,
        "Q1 2017",
        52,
        "Sunday",
        1,
        1,
        1,
        0,
    )
    assert_rows(calendar_df.filter("Date = '2017-01-01'"), [new_year_row])


def test_date_spine_is_empty_when_end_precedes_start(spark):
    assert date_spine(spark, date(2018, 1, 5), date(2018, 1, 1)).count() == 0
