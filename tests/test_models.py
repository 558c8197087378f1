"""Test exact model fits against reference solutions, and predictions for holdout accuracy and data leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from orderlens.models import (
    delivery,
    forecast,
    product_categories,
    queries,
    review_text,
    segments,
)
from orderlens.plans.fact import order_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import ParquetTables, override_tables
from orderlens.storage.scratch import checkpoint
from tests.brute_force import clip, fit_ridge_effects
from tests.support import (
    assert_rows,
    create_df,
    create_marketplace,
    collect_sorted_rows,
    select,
)

SINCE_CUTOFF = "purchased_at >= '2018-06-01'"
BEFORE_CUTOFF = "purchased_at < '2018-06-01' AND delivered_at < '2018-06-01'"


def select_complete_rows(statement, data_dir):
    return [row for row in select(statement, data_dir) if None not in row]


def test_review_score_coefficients(spark, data_dir):
    terms = [
        "intercept",
        "Is_Late",
        "Total_Delivery_Days",
        "Freight_Ratio",
        "Total_Items",
    ]
    rows = select_complete_rows(
        f"SELECT 1, {', '.join(terms[1:])}, review_score FROM fact", data_dir
    )
    matrix = np.array(rows, dtype=float)
    coefficients = (
        np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0].tolist()
        if rows
        else [None] * 5
    )
    assert_rows(
        queries.review_score_drivers(spark, data_dir),
        zip(terms, coefficients, [len(rows)] * 5),
    )


def test_seller_and_state_effects(spark, data_dir):
    rows = select_complete_rows(
        "SELECT seller_id, customer_state, Total_Delivery_Days FROM fact", data_dir
    )
    result_df = queries.seller_delay_effects(spark, data_dir)
    assert result_df.dtypes == [
        ("kind", "string"),
        ("id", "string"),
        ("n_orders", "bigint"),
        ("adjusted_days", "double"),
    ]
    expected = fit_ridge_effects(rows, ("seller", "state"), penalty=10) if rows else {}
    assert {row[:2]: row.adjusted_days for row in result_df.collect()} == pytest.approx(
        expected
    )


def test_clipped_revenue(spark, data_dir):
    expected = []
    for category, cents in select_complete_rows(
        f"SELECT {CATEGORY_COLUMN}, list(revenue_cents) FROM fact GROUP BY 1", data_dir
    ):
        inliers, n_passes = clip(cents)
        expected.append(
            (
                category,
                len(cents),
                len(inliers),
                n_passes,
                sum(inliers) / len(inliers) / 100,
                max(inliers) / 100,
            )
        )
    result_df = queries.clipped_revenue_baseline(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "int",
        "double",
        "double",
    ]
    assert_rows(result_df, expected)


def test_late_orders_get_higher_probabilities_than_on_time_orders(
    spark, data_dir, sample_dir
):
    result_df = queries.late_delivery_risk(spark, data_dir)
    expected = select(
        f"SELECT DISTINCT order_id, Is_Late FROM fact WHERE {SINCE_CUTOFF}", data_dir
    )
    assert_rows(result_df.drop("late_probability"), expected)
    rows = result_df.collect()
    assert all(0 <= row.late_probability <= 1 for row in rows)
    if data_dir == sample_dir:
        late_probs, on_time_probs = (
            np.array([row.late_probability for row in rows if row.Is_Late == flag])
            for flag in (1, 0)
        )
        assert (late_probs[:, None] > on_time_probs).mean() > 0.75
        labelled_probs = np.concatenate([late_probs, on_time_probs])
        assert labelled_probs.mean() == pytest.approx(
            len(late_probs) / len(labelled_probs), abs=0.04
        )


def test_delivery_estimates_beat_training_median_baseline(spark, sample_dir):
    result_df = queries.delivery_days_estimate(spark, sample_dir)
    orders_sql = "SELECT DISTINCT order_id, Total_Delivery_Days FROM fact WHERE"
    assert_rows(
        result_df.drop("predicted_days"),
        select(f"{orders_sql} {SINCE_CUTOFF}", sample_dir),
    )
    rows = result_df.collect()
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    actual, predicted = np.array(
        [row[1:] for row in rows if row.Total_Delivery_Days is not None]
    ).T
    median = np.median(
        [days for _, days in select(f"{orders_sql} {BEFORE_CUTOFF}", sample_dir)]
    )
    assert np.abs(actual - predicted).mean() < 0.85 * np.abs(actual - median).mean()


def test_post_cutoff_outcomes_do_not_leak_into_delivery_predictions(
    spark, tiny_dir, tmp_path
):
    def train_and_predict(histories_df, model_dir):
        delivery.train_delivery_model(histories_df, str(model_dir))
        scored_df = delivery.DeliveryModel.load(spark, str(model_dir)).predict(
            delivery.filter_purchased_since(histories_df)
        )
        return scored_df.select(
            "order_id", F.round("predicted_days", 6), F.round("late_probability", 6)
        )

    source_tables = {
        name: ParquetTables(spark, tiny_dir)[name] for name in delivery.DELIVERY_SOURCES
    }
    histories_df = checkpoint(delivery.build_order_histories(source_tables))
    masked_df = histories_df.withColumns(
        {
            name: when(expr(BEFORE_CUTOFF), col(name))
            for name in delivery.OUTCOME_COLUMNS
        }
    )
    assert_rows(
        train_and_predict(masked_df, tmp_path / "blinded"),
        collect_sorted_rows(train_and_predict(histories_df, tmp_path / "seeing")),
    )


@pytest.mark.parametrize(
    "n_states", [30, 70], ids=["solved directly", "solved by iteration"]
)
def test_delivery_model_learns_rare_lane_with_high_cardinality_features(
    spark, tmp_path, n_states
):
    lanes_df = spark.range(n_states**2 * 6).filter(
        f"id % {n_states**2} > 0 or id < {n_states**2 * 5}"
    )
    histories_df = lanes_df.selectExpr(
        f"string(id % {n_states}) as seller_state",
        f"string(id div {n_states} % {n_states}) as customer_state",
        "timestamp_ntz '2018-01-01' as purchased_at",
        "purchased_at + interval 30 days as promised_at",
        f"purchased_at + make_dt_interval(if(id % {n_states**2} = 0, 100, 5)) as delivered_at",
        *(
            "'s' as seller_id",
            "'c' as original_category",
            "1d as product_weight_g",
            "1 as Total_Items",
            "0 as Is_Late",
        ),
    )
    delivery.train_delivery_model(histories_df, str(tmp_path))
    scored_df = delivery.DeliveryModel.load(spark, str(tmp_path)).predict(
        histories_df.filter("seller_state = '0'")
    )
    days_by_state = {
        row.customer_state: row.predicted_days for row in scored_df.collect()
    }
    assert days_by_state["0"] > 3 * days_by_state["1"]


def test_text_model_beats_majority_class_baseline(spark, data_dir, sample_dir):
    result_df = queries.review_text_satisfaction(spark, data_dir)
    holdout_sql = """SELECT review_id, order_id, Satisfaction_Label FROM (SELECT DISTINCT * FROM dated_reviews)
                   WHERE review_comment_message NOTNULL AND created_at >= '2018-06-01'"""
    assert_rows(result_df.drop("predicted_label"), select(holdout_sql, data_dir))
    rows = result_df.collect()
    assert {row.predicted_label for row in rows} <= {"Negative", "Neutral", "Positive"}
    if data_dir == sample_dir:
        labelled = [row for row in rows if row.Satisfaction_Label]
        majority_count = max(
            Counter(row.Satisfaction_Label for row in labelled).values()
        )
        assert sum(
            row.predicted_label == row.Satisfaction_Label for row in labelled
        ) > majority_count + 0.2 * len(labelled)


def test_text_model_handles_case_folding_long_texts_and_missing_training_class(
    spark, tmp_path
):
    # The reviews are synthetic test data.
    examples = [(1, "péssimo straße")] * 5 + [(5, "ótimo")] * 9
    date_field = {"review_creation_date": "2018-01-01 00:00:00"}
    reviews = [
        {
            "review_id": str(i),
            "review_score": score,
            "review_comment_message": text,
            **date_field,
        }
        for i, (score, text) in enumerate(examples)
    ]
    comments_df = review_text.get_commented_reviews(
        create_marketplace(spark, order_reviews=reviews)["order_reviews"]
    )
    review_text.train_text_model(comments_df, str(tmp_path / "model"))
    expected = [
        ("PÉSSIMO!", "Negative"),
        ("STRASSE", "Negative"),
        ("unseen " * 20_000 + "péssimo", "Negative"),
        ("Ótimo", "Positive"),
        ("", "Positive"),
    ]
    texts_df = create_df(spark, "text string", [(text,) for text, _ in expected])
    assert_rows(
        review_text.classify_comments(texts_df, str(tmp_path / "model")), expected
    )


def test_text_model_retains_rare_word_in_large_vocabulary(spark, tmp_path):
    # Synthetic test data: 300,000 words occur twice, and the only negative review contains a single word.
    comments_df = spark.range(601).selectExpr(
        "if(id = 600, 'dreadful', array_join(sequence(id div 2 * 1000, id div 2 * 1000 + 999), ' ')) as text",
        "if(id = 600, 'Negative', 'Positive') as Satisfaction_Label",
        "timestamp_ntz '2018-01-01' as created_at",
    )
    review_text.train_text_model(comments_df, str(tmp_path))
    negative_df = create_df(spark, "text string", [("dreadful " * 10,)])
    assert (
        review_text.classify_comments(negative_df, str(tmp_path))
        .first()
        .predicted_label
        == "Negative"
    )


def test_forecast_covers_every_state_and_day_and_beats_historical_mean_baseline(
    spark, data_dir, sample_dir
):
    daily_counts = Counter(
        select("SELECT customer_state, purchased_at::DATE FROM fact", data_dir)
    )
    training_counts = Counter()
    for (state, day), n_orders in daily_counts.items():
        if state is not None and day and date(2016, 9, 1) <= day <= date(2018, 8, 31):
            training_counts[state] += n_orders
    days = [date(2018, 9, day_of_month) for day_of_month in range(1, 29)]
    result_df = queries.state_order_forecast(spark, data_dir)
    assert_rows(
        result_df.drop("forecast_orders"),
        [
            (state, day, daily_counts[state, day])
            for state in training_counts
            for day in days
        ],
    )
    rows = result_df.collect()
    assert all(0 <= row.forecast_orders < math.inf for row in rows)
    if data_dir == sample_dir:
        squared_error = sum(
            (row.actual_orders - row.forecast_orders) ** 2 for row in rows
        )
        assert squared_error < sum(
            (row.actual_orders - training_counts[row.customer_state] / 730) ** 2
            for row in rows
        )


def test_future_orders_do_not_leak_into_forecast(spark, tiny_dir):
    fact_df = order_fact(
        ParquetTables(spark, tiny_dir), forecast.state_order_forecast.columns
    )
    history_only_df = forecast.state_order_forecast(
        fact_df.filter("purchased_at < '2018-09-01'")
    )
    assert_rows(
        history_only_df.drop("actual_orders"),
        collect_sorted_rows(
            forecast.state_order_forecast(fact_df).drop("actual_orders")
        ),
    )


def test_forecast_preserves_weekly_peak(spark):
    days = [datetime(2018, 8, 31) - timedelta(days=offset) for offset in range(364)]
    orders = [
        ("XA", day) for day in days for _ in range(200 if day.weekday() == 0 else 1)
    ]
    result_df = forecast.state_order_forecast(
        create_df(spark, "customer_state string, purchased_at timestamp_ntz", orders)
    )
    rows = result_df.collect()
    assert sum(row.forecast_orders for row in rows) == pytest.approx(4 * 206)
    assert [
        row.forecast_orders for row in rows if row.day.weekday() == 0
    ] == pytest.approx([200] * 4, rel=0.05)


def test_seller_segments_refit_or_raise_when_not_converged(spark, monkeypatch):
    points = np.random.default_rng(0).integers(0, 1000, (2000, 2)).tolist()
    rows = [(f"s{i}", 0, days, score) for i, (days, score) in enumerate(points)]
    fact_df = create_df(
        spark,
        "seller_id string, Is_Late int, Total_Delivery_Days bigint, review_score int",
        rows,
    )
    monkeypatch.setattr(segments, "STARTS", 1)
    monkeypatch.setattr(segments, "TOLERANCES", (100.0,))
    with pytest.raises(RuntimeError, match="98%"):
        segments.seller_segments(fact_df, k=40)
    monkeypatch.setattr(segments, "TOLERANCES", (100.0, 0.005))
    assert segments.seller_segments(fact_df, k=40).count() == len(rows)


def test_seller_segments_converge_with_low_within_cluster_variance(
    spark, data_dir, sample_dir
):
    profile_sql = (
        "seller_id, count(*), avg(Is_Late), avg(Total_Delivery_Days), avg(review_score)"
    )
    result_df = queries.seller_segments(spark, data_dir)
    assert_rows(
        result_df.drop("segment"),
        select_complete_rows(f"SELECT {profile_sql} FROM fact GROUP BY 1", data_dir),
    )
    rows = result_df.collect()
    if not rows:
        return
    points = np.array([(math.log(row.n_orders), *row[2:5]) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels, assignments = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(labels))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(5))
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    if data_dir == sample_dir:
        assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    ("days", "n_segments"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 9], 2), ([2, 3], 2)]
)
def test_seller_segments_with_fewer_distinct_profiles_than_clusters(
    spark, days, n_segments
):
    rows = [(f"s{i}", value % 2, value, value % 4) for i, value in enumerate(days)]
    fact_df = create_df(
        spark,
        "seller_id string, Is_Late int, Total_Delivery_Days bigint, review_score int",
        rows,
    )
    assignments = [row.segment for row in segments.seller_segments(fact_df).collect()]
    assert (len(assignments), len(set(assignments))) == (len(days), n_segments)


def test_category_predictions_beat_majority_class_baseline(spark, data_dir, sample_dir):
    products = select(
        "SELECT product_id, product_category_name FROM products", data_dir
    )
    rows = collect_sorted_rows(queries.missing_category_prediction(spark, data_dir))
    assert [row[:2] for row in rows] == products
    class_counts = Counter(category for _, category in products if category is not None)
    assert {predicted for *_, predicted in rows} <= class_counts.keys()
    if data_dir == sample_dir:
        assert (
            sum(actual == predicted for _, actual, predicted in rows)
            > max(class_counts.values()) + 0.4 * class_counts.total()
        )


def test_category_prediction_has_no_target_leakage(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)

    def predict_with_label(category):
        label = when(col("product_id") == "p00", lit(category)).otherwise(
            col("product_category_name")
        )
        relabelled = override_tables(
            tables,
            products=tables["products"].withColumn("product_category_name", label),
        )
        return (
            product_categories.predict_categories(relabelled)
            .filter("product_id = 'p00'")
            .first()
            .predicted_category
        )

    assert (
        len(
            {
                predict_with_label(category)
                for category in (None, "kind_b", "one of a kind")
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    ("categories", "expected"),
    [(["a", None], ["a", "a"]), (["a", "b"], ["b", "a"]), ([None, None], [None, None])],
)
def test_category_predictions_with_minimal_training_data(spark, categories, expected):
    products = [
        {"product_id": f"p{i}", "product_category_name": category}
        for i, category in enumerate(categories)
    ]
    result_df = product_categories.predict_categories(
        create_marketplace(spark, products=products)
    )
    assert [predicted for *_, predicted in collect_sorted_rows(result_df)] == expected
