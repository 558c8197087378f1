"""Product category prediction from weight, dimensions, price and the sellers' other products.

Uses a naive Bayes classifier. To avoid target leakage, a product never contributes to its own prediction:
per-category feature distributions are fitted out of fold, and the product is excluded from its sellers'
category counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from orderlens.functions.columns import alias_columns
from orderlens.operators.joins import lookup_join
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import checkpoint_as_table

LABEL_COLUMN = "product_category_name"
FEATURE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "price",
)
NUM_FOLDS = 10

# Prior weight, in products, for shrinking each category's feature variances towards the pooled variances.
PRIOR_PRODUCTS = 2

# Features are modeled with a Student's t distribution so that one bad value cannot dominate the prediction.
DEGREES_OF_FREEDOM = 6

_MIN_VARIANCE = 1e-4


def _build_log_features(tables: Tables) -> DataFrame:
    """Return each product's category, fold, and log-transformed weight, dimensions and geometric mean price."""
    prices = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(exp(avg(log("price"))).alias("price"))
    )
    return (
        tables["products"]
        .join(prices, "product_id", "left")
        .select(
            "product_id",
            LABEL_COLUMN,
            pmod(F.hash("product_id"), lit(NUM_FOLDS)).alias("fold"),
            *(log(name).alias(name) for name in FEATURE_COLUMNS),
        )
    )


def _estimate_distribution(feature: str) -> Column:
    """Estimate a feature's mean and variance for a category from its own sums and the fold's pooled sums."""
    n, total, sum_squares = (
        coalesce(f"{feature}_{stat}", lit(0)) for stat in ("n", "sum", "squares")
    )
    squared_deviations = coalesce(sum_squares - try_divide(total**2, n), lit(0))

    def pooled_mean(category_sum: Column) -> Column:
        fold_window = Window.partitionBy("fold")
        return try_divide(
            F.sum(category_sum).over(fold_window), F.sum(n).over(fold_window)
        )

    within_variance = (
        squared_deviations + PRIOR_PRODUCTS * pooled_mean(squared_deviations)
    ) / (n + PRIOR_PRODUCTS)
    overall_variance = pooled_mean(sum_squares) - pooled_mean(total) ** 2
    variance = (
        when(n > 0, within_variance * (1 + try_divide(lit(1), n))).otherwise(
            overall_variance
        )
        + _MIN_VARIANCE
    )
    mean = coalesce(try_divide(total, n), pooled_mean(total))
    return struct(
        mean.alias("centre"),
        variance.alias("variance"),
        (log(variance) / 2).alias("log_width"),
    )


def _fit_fold_models(products: DataFrame) -> DataFrame:
    """Return one row per fold, with `categories` parameters fitted on the labeled products of all other folds."""
    aggregates = {"n": count("*")}
    for name in FEATURE_COLUMNS:
        aggregates |= {
            f"{name}_n": count(name),
            f"{name}_sum": F.sum(name),
            f"{name}_squares": F.sum(col(name) ** 2),
        }
    fold_stats = (
        products.dropna(subset=LABEL_COLUMN)
        .groupBy("fold", LABEL_COLUMN)
        .agg(*alias_columns(aggregates))
    )
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    out_of_fold_stats = (
        fold_stats.withColumn("fold", explode(other_folds))
        .groupBy("fold", LABEL_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    prior = col("n") / F.sum("n").over(Window.partitionBy("fold"))
    category = struct(
        LABEL_COLUMN,
        prior.alias("share"),
        *(_estimate_distribution(name).alias(name) for name in FEATURE_COLUMNS),
    )
    sorted_categories = sort_array(collect_list("category"))
    return (
        out_of_fold_stats.withColumn("category", category)
        .groupBy("fold")
        .agg(sorted_categories.alias("categories"))
    )


def _count_seller_votes(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return a `votes` map for each sold product, counting its sellers' other products by category."""
    seller_products = order_items.select("seller_id", "product_id").dropna().distinct()
    seller_products = seller_products.join(
        products.select("product_id", col(LABEL_COLUMN).alias("own")), "product_id"
    )
    seller_category_counts = (
        seller_products.groupBy("seller_id", col("own").alias(LABEL_COLUMN))
        .agg(count("*").alias("n"))
        .groupBy("seller_id")
        .agg(
            collect_list(
                when(col(LABEL_COLUMN).isNotNull(), struct(LABEL_COLUMN, "n"))
            ).alias("range")
        )
    )
    n_other_products = col("n") - col(LABEL_COLUMN).eqNullSafe(col("own")).cast("int")
    return (
        lookup_join(seller_products, seller_category_counts, "seller_id", "inner")
        .select("product_id", "own", inline("range"))
        .groupBy("product_id", LABEL_COLUMN)
        .agg(F.sum(n_other_products).alias("n"))
        .groupBy("product_id")
        .agg(map_from_entries(collect_list(struct(LABEL_COLUMN, "n"))).alias("votes"))
    )


def _negative_log_likelihood(category: Column) -> Column:
    """Return the negative log-likelihood that the product belongs to the category."""
    votes = coalesce(try_element_at("votes", category[LABEL_COLUMN]), lit(0))
    base_nll = -log(votes + category["share"])
    residual_factor = lit(1.0)
    for name in FEATURE_COLUMNS:
        residual = col(name) - category[name]["centre"]
        base_nll += when(residual.isNotNull(), category[name]["log_width"]).otherwise(
            0.0
        )
        residual_factor *= coalesce(
            1 + residual * residual / (category[name]["variance"] * DEGREES_OF_FREEDOM),
            lit(1.0),
        )
    return base_nll + (DEGREES_OF_FREEDOM + 1) / 2 * log(residual_factor)


def _fallback_category(products: DataFrame) -> Column:
    """Return another product's category as a fallback for folds with no training data."""
    labeled = when(col(LABEL_COLUMN).isNotNull(), struct("product_id", LABEL_COLUMN))
    bounds = products.agg(
        struct(F.min(labeled).alias("first"), F.max(labeled).alias("last"))
    ).scalar()
    return when(
        bounds["first"]["product_id"] == col("product_id"), bounds["last"]
    ).otherwise(bounds["first"])[LABEL_COLUMN]


def predict_categories(tables: Tables) -> DataFrame:
    """Return each product's category, if any, and `predicted_category` (null only if no product is labeled)."""
    products = checkpoint_as_table(_build_log_features(tables))
    features = products.join(
        _count_seller_votes(tables["order_items"], products), "product_id", "left"
    )
    models = checkpoint_as_table(_fit_fold_models(products))
    # Selecting by array position keeps scoring in a single codegen stage that emits one row per product.
    best_positions = (
        features.join(models, "fold", "left")
        .select(
            *features.columns,
            posexplode_outer("categories").alias("position", "category"),
        )
        .groupBy("product_id", LABEL_COLUMN, "fold")
        .agg(
            min_by("position", _negative_log_likelihood(col("category"))).alias(
                "position"
            )
        )
    )
    prediction = coalesce(
        get("categories", "position")[LABEL_COLUMN], _fallback_category(products)
    )
    return best_positions.join(models, "fold", "left").select(
        "product_id", LABEL_COLUMN, prediction.alias("predicted_category")
    )
