"""Model entry points, each taking a SparkSession and a directory of the marketplace's Parquet tables.

Queries that save a model write it to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import (
    delivery,
    explanations,
    forecast,
    product_categories,
    review_text,
    segments,
)
from orderlens.plans.queries import run_analysis
from orderlens.sources.tables import ParquetTables
from orderlens.storage.scratch import checkpoint, new_scratch_path


def _train_and_predict_delivery(
    spark: SparkSession, data_dir: str, outcome: str, prediction: str
) -> DataFrame:
    """Train on pre-cutoff orders with a known outcome, then return the outcome and prediction for all later orders."""
    histories = checkpoint(
        delivery.build_order_histories(ParquetTables(spark, data_dir))
    )
    model_dir = new_scratch_path(spark, "delivery-model")
    delivery.train_delivery_model(histories.dropna(subset=outcome), model_dir)
    predictions = delivery.DeliveryModel.load(spark, model_dir).predict(
        delivery.filter_purchased_since(histories)
    )
    return predictions.select("order_id", outcome, prediction)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late delivery probability, as of purchase time, for each order since the training cutoff."""
    return _train_and_predict_delivery(spark, data_dir, "Is_Late", "late_probability")


def delivery_days_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery days, as of purchase time, for each order since the training cutoff."""
    return _train_and_predict_delivery(
        spark, data_dir, "Total_Delivery_Days", "predicted_days"
    )


def review_text_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict satisfaction from the text of each commented review since the training cutoff."""
    comments = checkpoint(
        review_text.get_commented_reviews(
            ParquetTables(spark, data_dir)["order_reviews"]
        )
    )
    model_dir = new_scratch_path(spark, "review-text-model")
    review_text.train_text_model(comments, model_dir)
    predictions = review_text.classify_comments(
        review_text.filter_created_since(comments), model_dir
    )
    return predictions.select(
        "review_id", "order_id", "Satisfaction_Label", "predicted_label"
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, to impute missing categories and cross-check existing ones."""
    return product_categories.predict_categories(ParquetTables(spark, data_dir))


def state_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily orders per customer state, alongside the actuals."""
    return run_analysis(forecast.state_order_forecast, spark, data_dir)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by order volume, late rate, delivery time and review score."""
    return run_analysis(segments.seller_segments, spark, data_dir)


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of lateness, delivery time, freight ratio and basket size on the review score."""
    return run_analysis(explanations.review_score_drivers, spark, data_dir)


def freight_model_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress freight on product weight for each category."""
    return explanations.freight_model_by_category(ParquetTables(spark, data_dir))


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate seller and destination effects on delivery days."""
    return run_analysis(explanations.seller_delay_effects, spark, data_dir)


def clipped_revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's baseline order value after removing outliers."""
    return run_analysis(explanations.clipped_revenue_baseline, spark, data_dir)
