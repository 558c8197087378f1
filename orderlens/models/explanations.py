"""Explanatory models for review scores, freight, delivery times and order values."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bround, col, count, lit, var_pop, when

from orderlens.functions.exact import (
    BASIS_POINTS_PER_UNIT,
    to_cents,
    from_cents,
    round_to_long,
)
from orderlens.operators.clipping import sigma_clip
from orderlens.operators.regression import (
    fit_lines,
    fit_least_squares,
    fit_two_way_effects,
)
from orderlens.plans.fact import reads_columns, with_product
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import checkpoint

GRAMS_PER_KG = 1000

# Review score predictors, mapped to the scale factor that converts each to an integer.
SCORE_FACTORS = {
    "Is_Late": 1,
    "Total_Delivery_Days": 1,
    "Freight_Ratio": int(BASIS_POINTS_PER_UNIT),
    "Total_Items": 1,
}


@reads_columns("review_score", *SCORE_FACTORS)
def review_score_drivers(fact: DataFrame) -> DataFrame:
    """Estimate the change in review score per unit of each predictor, holding the others fixed.

    Fits ordinary least squares on orders with no missing values. The coefficients are null if the
    predictors are collinear in those orders.
    """
    orders = fact.dropna(subset=review_score_drivers.columns)
    features = [
        round_to_long(col(name) * scale) for name, scale in SCORE_FACTORS.items()
    ]
    fit = fit_least_squares(orders, col("review_score"), features)

    term_scales = {"intercept": 1, **SCORE_FACTORS}
    coefficients = [None] * len(term_scales)
    if fit.coefficients:
        coefficients = [
            float(value * scale)
            for value, scale in zip(fit.coefficients, term_scales.values())
        ]
    coefficient_table = pa.table(
        {"term": list(term_scales), "coefficient": pa.array(coefficients, pa.float64())}
    )
    return fact.sparkSession.createDataFrame(coefficient_table).withColumn(
        "n_orders", lit(fit.n_rows).cast("long")
    )


def freight_model_by_category(tables: Tables) -> DataFrame:
    """Fit freight as a base charge plus a rate per kilogram for each category, and report the RMSE.

    Includes all order lines, even those of canceled orders. Lines are pre-aggregated by product before any join.
    """
    product_stats = (
        tables["order_items"]
        .dropna(subset="freight_value")
        .groupBy("product_id")
        .agg(
            count("*").alias("n"),
            avg("freight_value").alias("y"),
            var_pop("freight_value").alias("y_variance"),
        )
    )
    weight_kg = (col("product_weight_g") / GRAMS_PER_KG).alias("x")
    points = (
        with_product(tables, product_stats)
        .select(CATEGORY_COLUMN, weight_kg, "n", "y", "y_variance")
        .dropna(subset="x")
    )
    return fit_lines(checkpoint(points), CATEGORY_COLUMN).select(
        CATEGORY_COLUMN,
        col("n").alias("n_lines"),
        col("intercept").alias("base_freight"),
        col("slope").alias("freight_per_kg"),
        bround("rmse", 6).alias("rmse"),
    )


@reads_columns("Total_Delivery_Days", "seller_id", "customer_state")
def seller_delay_effects(fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate delivery days per seller adjusted for destination state, and per state adjusted for seller.

    The adjustment avoids bias against sellers who serve remote states. Estimates for sellers or states
    with few orders shrink towards the overall mean, as if `penalty` average orders had been added.
    """
    orders = fact.dropna(subset=seller_delay_effects.columns)
    return fit_two_way_effects(
        orders, "Total_Delivery_Days", "seller_id", "customer_state", penalty
    ).select(
        when(col("factor") == "seller_id", "seller").otherwise("state").alias("kind"),
        "id",
        col("n_rows").alias("n_orders"),
        col("adjusted").alias("adjusted_days"),
    )


@reads_columns(CATEGORY_COLUMN, "Total_Revenue")
def clipped_revenue_baseline(fact: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each category's baseline order value, removing outliers by iterative sigma clipping."""
    return sigma_clip(fact, CATEGORY_COLUMN, to_cents("Total_Revenue"), sigmas).select(
        CATEGORY_COLUMN,
        col("n_rows").alias("n_orders"),
        "n_kept",
        col("n_passes").cast("int").alias("n_rounds"),
        from_cents(col("sum") / col("n_kept")).alias("mean_revenue"),
        from_cents("max").alias("max_revenue"),
    )
