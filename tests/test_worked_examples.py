"""Test analyses on small datasets against hand-calculated results, independently of any SQL."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlens.errors import SourceError
from orderlens.jobs.star_schema import denormalize_sales, publish_star_schema
from orderlens.plans import (
    audit,
    buyers,
    calendar,
    insights,
    logistics,
    sellers,
    source_checks,
    updates,
)
from tests.support import assert_rows, create_df, create_marketplace


def january(day: int | None, hour: int = 0) -> datetime | None:
    return day and datetime(2018, 1, day, hour)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_late_pct_divides_by_all_orders_and_on_time_rate_by_delivered_orders(spark):
    fact_df = create_df(spark, "Is_Late int", [(1,), (0,), (0,), (0,), (None,)])
    assert audit.anomaly_summary(fact_df).first().late_pct == 20
    assert insights.on_time_rate(fact_df).first().OnTime_Rate == 75


def test_anomalous_orders(spark):
    rows = [("a", 31, 0), ("b", 30, 1), ("b", 30, 1), ("c", -1, None), ("d", 0, 0)]
    anomalies_df = audit.anomalous_orders(
        create_df(spark, "order_id string, Days_To_Ship bigint, Is_Late int", rows)
    )
    assert_rows(
        anomalies_df,
        [
            ("a", "slow_ship", 1),
            ("b", "late", 2),
            ("b", "duplicate_id", 1),
            ("c", "negative_ship", 1),
        ],
    )


def test_date_spine_ignores_sentinel_timestamps(spark):
    orders = make_records(
        "order_purchase_timestamp order_estimated_delivery_date",
        ("2018-01-20 10:00:00", "2018-03-02 00:00:00"),
        ("2018-02-01 10:00:00", "9999-12-31 00:00:00"),
        ("2018-02-02 10:00:00", None),
        ("1970-01-01 00:00:00", "1970-01-01 00:00:00"),
        (None, "2030-01-01 00:00:00"),
    )
    spine_df = calendar.order_date_spine(
        create_marketplace(spark, market_orders=orders)["market_orders"]
    )
    assert_rows(
        spine_df.agg(F.min("day"), F.max("day"), count("*")),
        [(date(2018, 1, 1), date(2018, 3, 31), 90)],
    )


def test_daily_open_backlog(spark):
    orders = [
        (1, 4, 3),
        (1, 4, 3),
        (3, None, None),
        (3, 3, 1),
        (None, None, 1),
        (4, 9, 2),
    ]
    schema = "purchased_at timestamp_ntz, delivered_at timestamp_ntz, promised_at timestamp_ntz"
    fact_df = create_df(spark, schema, [tuple(map(january, days)) for days in orders])
    backlog_df = logistics.daily_open_backlog(
        fact_df, date(2018, 1, 2), date(2018, 1, 5)
    )
    assert_rows(
        backlog_df.select(F.day("day"), "n_open", "n_overdue"),
        [(2, 2, 0), (3, 3, 2), (4, 2, 1), (5, 2, 1)],
    )


def test_delivery_stage_breakdown(spark):
    orders = [
        (1, 2, 4, 8, 0),
        (1, 1, 2, 4, 0),
        (1, 4, 5, 25, 1),
        (1, 3, 2, 9, 0),
        (1, 2, 3, None, None),
    ]
    timestamp_ddl = ", ".join(
        f"{name} timestamp_ntz"
        for name in logistics.delivery_stage_breakdown.columns[:4]
    )
    fact_df = create_df(
        spark,
        f"{timestamp_ddl}, Is_Late int",
        [(*map(january, row[:4]), row[4]) for row in orders],
    )
    expected = [("2018-01", 0, 2, 0.5, 1.5, 3.0), ("2018-01", 1, 1, 3.0, 1.0, 20.0)]
    assert_rows(logistics.delivery_stage_breakdown(fact_df), expected)


def test_state_satisfaction_gap(spark):
    # The platform-wide mean review score is 3.5 overall, 4.5 for on-time orders and 1.5 for late orders.
    rows = [
        ("XA", 0, 5),
        ("XA", 0, 5),
        ("XA", 0, 5),
        ("XB", 0, 3),
        ("XB", 1, 1),
        ("XB", 1, 2),
        ("XB", 1, None),
    ]
    gaps_df = logistics.state_satisfaction_gap(
        create_df(spark, "customer_state string, Is_Late int, review_score int", rows)
    )
    assert_rows(
        gaps_df, [("XA", 3, 5.0, 1.5, 1.0, 0.5), ("XB", 3, 2.0, -1.5, -1.0, -0.5)]
    )


def test_seller_scorecard(spark):
    late = ("a", None, *map(str, map(january, (5, 20, 10))))
    on_time = ("b", None, *map(str, map(january, (2, 8, 10))))
    date_columns = "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
    tables = create_marketplace(
        spark,
        market_orders=make_records(
            f"order_id order_status {date_columns}",
            late,
            late,
            on_time,
            ("c", "canceled", *[None] * 3),
        ),
        order_items=make_records(
            "order_id seller_id shipping_limit_date price freight_value",
            *[("a", "s", str(january(4)), 10.0, 1.0)] * 2,
            ("a", "t", str(january(5)), 7.0, None),
            ("b", "s", "pending", 0.5, 0.25),
            ("c", "s", None, 99.0, 1.0),
        ),
        order_reviews=make_records(
            "order_id review_score", ("a", 1), ("a", 2), ("b", 5)
        ),
    )
    assert_rows(
        sellers.seller_scorecard(tables),
        [("s", 2, 3, 22.75, 2, 50.0, 3.5), ("t", 1, 1, 0.0, 0, 100.0, 2.0)],
    )


def test_seller_trailing_late_rate_covers_current_and_preceding_29_days(spark):
    rows = [
        ("s", january(1, 23), 1),
        ("s", january(30), 0),
        ("s", january(31), 0),
        ("s", january(31, 5), 0),
    ]
    excluded_rows = [("s", january(2), None), (None, january(2), 1)]
    fact_df = create_df(
        spark,
        "seller_id string, delivered_at timestamp_ntz, Is_Late int",
        rows + excluded_rows,
    )
    rates_df = sellers.seller_trailing_late_rate(fact_df).withColumn(
        "delivery_date", F.day("delivery_date")
    )
    assert_rows(
        rates_df,
        [("s", 1, 1, 1, 1, 100.0), ("s", 30, 1, 2, 1, 50.0), ("s", 31, 2, 3, 0, 0.0)],
    )


def test_payment_reconciliation(spark):
    payments = {
        "within a cent": [10.01],
        "over": [5.01, 5.01],
        "under": [10.0, -0.02],
        "unknown": [None],
        "empty": [1.0],
    }
    tables = create_marketplace(
        spark,
        market_orders=[
            {"order_id": order_id} for order_id in (*payments, "over", "unpaid")
        ],
        order_items=[
            {"order_id": order_id, "price": 9.0, "freight_value": 1.0}
            for order_id in (*list(payments)[:4], "unpaid")
        ],
        order_payments=[
            {"order_id": order_id, "payment_value": value}
            for order_id in payments
            for value in payments[order_id]
        ],
    )
    assert_rows(
        source_checks.payment_reconciliation(tables),
        [
            ("over", 10.0, 10.02, 0.02, "overpaid"),
            ("under", 10.0, 9.98, -0.02, "underpaid"),
            ("unknown", 10.0, 0.0, -10.0, "underpaid"),
            ("empty", None, 1.0, None, "no_lines"),
            ("unpaid", 10.0, None, None, "no_payments"),
        ],
    )


def test_buyer_cohort_retention(spark):
    rows = [
        ("a", 2017, 12),
        ("a", 2018, 2),
        ("a", 2018, 2),
        ("b", 2017, 12),
        ("c", 2018, 2),
        ("d", None, None),
    ]
    schema = "customer_unique_id string, Purchase_Year int, Purchase_Month_Num int"
    fact_df = create_df(spark, schema, [*rows, (None, 2018, 1)])
    expected = [
        ("2017-12", 0, 2, 2, 100.0),
        ("2017-12", 2, 1, 2, 50.0),
        ("2018-02", 0, 1, 1, 100.0),
    ]
    assert_rows(buyers.buyer_cohort_retention(fact_df), expected)


def test_repeat_rate_by_first_delivery(spark):
    rows = [
        ("a", 1, "1", 0),
        ("a", 9, "2", 1),
        ("b", 2, "3", 0),
        ("b", 2, "4", 1),
        ("c", 3, "5", 1),
    ]
    schema = "customer_unique_id string, purchased_at timestamp_ntz, order_id string, Is_Late int"
    fact_df = create_df(
        spark, schema, [(buyer, january(day), *rest) for buyer, day, *rest in rows]
    )
    assert_rows(
        buyers.repeat_rate_by_first_delivery(fact_df),
        [("2018-01", 0, 2, 1, 50.0), ("2018-01", 1, 1, 0, 0.0)],
    )


def test_installment_profile(spark):
    rows = [
        ("card", 1, 10.0),
        ("card", 1, 20.0),
        ("card", 1, None),
        ("card", 6, 90.0),
        ("slip", 1, 5.0),
    ]
    schema = "payment_type string, payment_installments int, Total_Revenue double"
    profile_df = buyers.installment_profile(
        create_df(spark, schema, [*rows, (None, 1, 1.0)])
    )
    assert_rows(
        profile_df,
        [
            ("card", 1, 3, 15.0, 75.0),
            ("card", 6, 1, 90.0, 25.0),
            ("slip", 1, 1, 5.0, 100.0),
        ],
    )


def test_buyer_value_scores(spark):
    orders = [
        ("1", "a", 1),
        ("1", "a", 1),
        ("2", "b", 1),
        ("3", "c", 5),
        ("4", "c", 31),
    ]
    tables = create_marketplace(
        spark,
        market_orders=make_records(
            "order_id customer_id order_purchase_timestamp",
            *((*ids, str(january(day))) for *ids, day in orders),
        ),
        order_items=make_records(
            "order_id price freight_value",
            ("1", 8.0, 1.0),
            ("3", 2.0, 0.5),
            ("4", 2.0, 0.5),
        ),
        market_customers=[
            {"customer_id": customer_id, "customer_unique_id": customer_id}
            for customer_id in "abc"
        ],
    )
    expected = [
        ("a", 29, 1, 9.0, 1, 1, 4),
        ("b", 29, 1, 0.0, 1, 1, 1),
        ("c", -1, 2, 5.0, 4, 4, 2),
    ]
    assert_rows(buyers.buyer_value_scores(tables, as_of=date(2018, 1, 30)), expected)


def create_versioned_marketplace(spark):
    versions = [
        (1, 1, "a", "new"),
        (3, 2, "a", "sent"),
        (2, 2, "a", "paid"),
        (4, 3, "a", "sent"),
        (5, 4, "a", "new"),
    ]
    versions += [(6, 1, "b", None), (6, 1, "b", None)]
    return create_marketplace(
        spark,
        market_orders=make_records(
            "order_id order_status", ("a", "new"), ("a", "new"), ("c", None)
        ),
        order_updates=make_records(
            "update_id updated_at order_id order_status",
            *((update_id, january(day), *rest) for update_id, day, *rest in versions),
        ),
    )


def test_order_status_transitions(spark):
    tables = create_versioned_marketplace(spark)
    transitions_df = updates.order_status_transitions(
        tables["market_orders"], tables["order_updates"]
    )
    assert_rows(transitions_df, [(False, "new", "new", 1), (True, None, None, 1)])


def test_version_history_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = create_versioned_marketplace(spark)
    history_df = updates.version_history(
        tables["market_orders"], tables["order_updates"]
    )
    assert_rows(
        history_df.select(*history_df.columns[:5], "order_status"),
        [
            ("a", 1, None, january(2), False, "new"),
            ("a", 2, january(2), january(4), False, "sent"),
            ("a", 3, january(4), None, True, "new"),
            ("b", 1, january(1), None, True, None),
            ("c", 1, None, None, True, None),
        ],
    )


def test_star_schema_maps_unmatched_keys_to_unknown_member_and_rejects_multiple_matches(
    spark, tmp_path
):
    rows = {
        "market_orders": [
            {"order_id": "a", "order_purchase_timestamp": "2030-01-01 00:00:00"}
        ]
        * 2,
        "order_items": make_records(
            "order_id seller_id", ("a", "unknown"), ("a", "unlisted"), ("a", None)
        ),
        "sellers": [{"seller_id": "unknown", "seller_state": "XA"}],
    }
    sales_df = denormalize_sales(
        publish_star_schema(create_marketplace(spark, **rows), str(tmp_path))
    )
    assert_rows(
        sales_df.select("Date", "seller_id", "seller_state"),
        [(None, "unknown", "XA"), *[(None, None, None)] * 2],
    )
    with pytest.raises(SourceError, match="find 2 members"):
        publish_star_schema(
            create_marketplace(spark, **{**rows, "sellers": rows["sellers"] * 2}),
            str(tmp_path),
        )
