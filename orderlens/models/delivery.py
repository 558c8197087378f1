"""Predict an order's delivery time and probability of late delivery at the time of purchase.

A single model makes both predictions. Log delivery time is modelled as a ridge regression on route and basket
features, plus a per-seller effect, plus noise. An order is late when its delivery time exceeds the promised time,
so every past delivery informs the risk estimate, not just the few late ones.

Every observed feature value gets a coefficient. Spark uses a single-pass solver for small feature counts and an
iterative one otherwise. Seller effects are stored in a table and joined, since the number of sellers is unbounded.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    stddev_pop,
    weekday,
    when,
)

from orderlens.functions.times import SECONDS_PER_DAY, elapsed_seconds
from orderlens.models import NO_LIMIT, TRAINING_CUTOFF
from orderlens.operators.grouping import with_null_row
from orderlens.operators.skew import skew_join
from orderlens.parallel import run_concurrently
from orderlens.plans.fact import distinct_order_fact
from orderlens.sources.tables import Tables
from orderlens.storage.files import read_metadata, write_record
from orderlens.storage.scratch import save_table
from orderlens.storage.versions import get_latest_version_dir, new_version

PURCHASE_TIME_FEATURES = (
    "purchased_at",
    "promised_at",
    "customer_state",
    "seller_state",
    "seller_id",
    "original_category",
    "product_weight_g",
    "Total_Items",
)
OUTCOME_COLUMNS = ("delivered_at", "Total_Delivery_Days", "Is_Late")

DELIVERY_SOURCES = (
    "market_orders",
    "order_items",
    "market_customers",
    "sellers",
    "products",
)

# Shrinkage pseudo-count: each effect is estimated as if this many average orders had also been observed.
PRIOR_ORDERS = 5

# Priors for the delivery time and the noise standard deviation, weighted as a single order.
PRIOR_DAYS = 10
PRIOR_SPREAD = 0.5


def build_order_histories(tables: Tables) -> DataFrame:
    """Return one row per sale with its purchase-time features and delivery outcome."""
    return distinct_order_fact(
        tables, ["order_id", *PURCHASE_TIME_FEATURES, *OUTCOME_COLUMNS]
    )


def _log_days_until(timestamp_col: str) -> Column:
    days = elapsed_seconds("purchased_at", timestamp_col) / SECONDS_PER_DAY
    return log1p(when(days < 0, 0.0).otherwise(days))


def _with_feature_tokens(orders: DataFrame) -> DataFrame:
    """Add feature tokens such as "to=XA". Quantities are bucketed on a log scale, and nulls get their own token."""
    features = {
        "to": col("customer_state"),
        "from": col("seller_state"),
        "lane": concat("seller_state", lit(">"), "customer_state"),
        "local": col("seller_state") == col("customer_state"),
        "category": col("original_category"),
        "weight": floor(log2("product_weight_g")),
        "items": floor(log2("Total_Items")),
        "weekday": weekday("purchased_at"),
        "promise": floor(_log_days_until("promised_at") * 4),
    }
    tokens = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return orders.withColumn("traits", array(*tokens))


def _estimate_seller_effects(predictions: DataFrame) -> DataFrame:
    """Estimate each seller's effect as its shrunken mean residual, along with the remaining squared error."""
    residual = col("log_days") - col("route_log_days")
    effect = F.sum(residual) / (count("*") + PRIOR_ORDERS)
    return predictions.groupBy("seller_id").agg(
        effect.alias("pace"),
        count("*").alias("n_orders"),
        (
            F.sum(residual**2) - 2 * effect * F.sum(residual) + count("*") * effect**2
        ).alias("squared_error"),
    )


def train_delivery_model(
    histories: DataFrame, model_dir: str, cutoff: date = TRAINING_CUTOFF
) -> None:
    """Fit the model on orders both purchased and delivered before the cutoff, and save it.

    `histories` is scanned four times, so materialize or checkpoint the output of `build_order_histories` first.
    """
    spark = histories.sparkSession
    delivered = histories.filter(
        (col("purchased_at") < lit(cutoff)) & (col("delivered_at") < lit(cutoff))
    )
    log_days = coalesce(_log_days_until("delivered_at"), lit(math.log1p(PRIOR_DAYS)))
    training = _with_feature_tokens(with_null_row(delivered)).withColumn(
        "log_days", log_days
    )
    aggregates = count("purchased_at"), avg("Is_Late"), stddev_pop("log_days")
    n_orders, late_share, label_stddev = training.agg(*aggregates).first()

    regression = LinearRegression(
        labelCol="log_days",
        predictionCol="route_log_days",
        maxIter=NO_LIMIT,
        tol=1e-9,
        standardization=False,
        # MLlib divides the penalty by the label's standard deviation.
        regParam=PRIOR_ORDERS / (n_orders + 1) * (label_stddev or 1),
    )
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=NO_LIMIT
    )
    route_model = Pipeline(stages=[encoder, regression]).fit(training)

    with new_version(spark, model_dir) as output_dir:
        seller_effects, _ = run_concurrently(
            spark,
            lambda: save_table(
                _estimate_seller_effects(route_model.transform(training)),
                f"{output_dir}/seller_paces",
            ),
            lambda: route_model.save(f"{output_dir}/routes"),
        )
        (squared_error,) = seller_effects.agg(F.sum("squared_error")).first()
        noise_stddev = math.sqrt((squared_error + PRIOR_SPREAD**2) / (n_orders + 1))
        write_record(
            spark,
            f"{output_dir}/noise.json",
            {"spread": noise_stddev, "late_share": late_share or 0.0},
        )


@dataclass(frozen=True)
class DeliveryModel:
    """A trained delivery model.

    `spread` is the noise standard deviation. `late_share` is the fallback probability when `promised_at` is null.
    """

    routes: PipelineModel
    seller_paces: DataFrame
    spread: float
    late_share: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeliveryModel":
        """Load the latest model version saved by `train_delivery_model`."""
        path = get_latest_version_dir(spark, model_dir)
        seller_effects = spark.read.schema("seller_id string, pace double").parquet(
            f"{path}/seller_paces"
        )
        return cls(
            PipelineModel.load(f"{path}/routes"),
            seller_effects,
            **read_metadata(spark, f"{path}/noise.json"),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add non-null `predicted_days` and `late_probability` columns, using only `PURCHASE_TIME_FEATURES`."""
        scored = self.routes.transform(
            _with_feature_tokens(skew_join(orders, self.seller_paces, "seller_id"))
        )
        log_days = col("route_log_days") + coalesce("pace", lit(0.0))
        # Recorded delivery days are rounded down, which subtracts half a day on average.
        whole_days = greatest(expm1(log_days) - 0.5, lit(0.0))
        # Assume logistic noise, with scale = stddev * sqrt(3) / pi.
        margin = (_log_days_until("promised_at") - log_days) / (
            self.spread * math.sqrt(3) / math.pi
        )
        late_prob = coalesce(1 / (1 + exp(margin)), lit(self.late_share))
        return scored.select(
            *orders.columns,
            whole_days.alias("predicted_days"),
            late_prob.alias("late_probability"),
        )


def filter_purchased_since(
    histories: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the orders purchased on or after the cutoff date."""
    return histories.filter(col("purchased_at") >= lit(cutoff))
