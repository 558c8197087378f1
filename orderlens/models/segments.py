"""Seller segmentation with k-means, so that each segment can be managed differently."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    count,
    lit,
    log,
    stddev_pop,
    when,
)

from orderlens.functions.measures import mean
from orderlens.models import NO_LIMIT
from orderlens.operators.grouping import group_by_non_null
from orderlens.parallel import map_concurrently
from orderlens.plans.fact import reads_columns
from orderlens.storage.scratch import checkpoint

# K-means can converge to a poor local optimum, so run several initializations and keep the lowest-cost model.
STARTS = 4

# Convergence tolerances for centroid movement, in standard deviations. If the first leaves too few sellers
# closest to their own segment's centroid, refit with the second, which is effectively zero.
TOLERANCES = (0.005, 1e-9)
MIN_CONVERGED_SHARE = 0.98


def _converged_share(assignments: DataFrame, features: list[Column]) -> float:
    """Return the fraction of sellers that are closest to their own segment's centroid."""
    centroids = (
        assignments.groupBy("segment").agg(array(*map(F.avg, features))).collect()
    )
    distances = {
        segment: sum((col - coord) ** 2 for col, coord in zip(features, centroid))
        for segment, centroid in centroids
    }
    assigned_distance = coalesce(
        *(
            when(F.col("segment") == segment, distance)
            for segment, distance in distances.items()
        )
    )
    return assignments.agg(
        F.avg((assigned_distance <= array_min(array(*distances.values()))).cast("int"))
    ).first()[0]


@reads_columns("seller_id", "Is_Late", "Total_Delivery_Days", "review_score")
def seller_segments(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return each seller's order count, late rate, mean delivery days, mean review score and `segment` (0 to `k` - 1).

    Order count is log-transformed, and all four features are standardized for equal weight. Sellers with a
    null feature are excluded.
    """
    profiles = group_by_non_null(fact, "seller_id").agg(
        count("*").alias("n_orders"),
        mean("Is_Late").alias("late_rate"),
        mean("Total_Delivery_Days").alias("avg_days"),
        mean("review_score").alias("avg_review"),
    )
    sellers = checkpoint(profiles.dropna())
    features = [
        log("n_orders"),
        F.col("late_rate"),
        F.col("avg_days"),
        F.col("avg_review"),
    ]
    means, stddevs = sellers.agg(
        array(*map(F.avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return sellers.withColumn("segment", lit(0))

    scaled_features = [
        (col - avg) / stddev
        for col, avg, stddev in zip(features, means, stddevs)
        if stddev
    ]
    training_df = sellers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(tolerance: float, seed: int) -> KMeansModel:
        # Use the row solver: the block solver fails when it finds fewer than k distinct centroids.
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=NO_LIMIT,
            tol=tolerance,
            solver="row",
            predictionCol="segment",
        )
        return kmeans.fit(training_df)

    for tolerance in TOLERANCES:
        models = map_concurrently(
            fact.sparkSession, partial(fit_kmeans, tolerance), range(STARTS)
        )
        assignments = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(training_df)
            .drop("features")
        )
        if _converged_share(assignments, scaled_features) >= MIN_CONVERGED_SHARE:
            return assignments
    raise RuntimeError(
        f"Fewer than {MIN_CONVERGED_SHARE:.0%} of the sellers lie nearest to their own segment."
    )
