"""Sentiment classification of review text as negative, neutral or positive.

Uses naive Bayes with feature hashing, so even rare tokens contribute. The model trains in two passes, has a
bounded size regardless of the number of reviews, and scores without a shuffle.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, VarianceThresholdSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    upper,
)

from orderlens.functions.rules import SATISFACTION_LABELS, satisfaction_label
from orderlens.functions.times import parse_timestamp
from orderlens.models import TRAINING_CUTOFF
from orderlens.operators.grouping import select_constants
from orderlens.storage.versions import get_latest_version_dir, new_version

HASH_BUCKETS = 2**18

# Matches a sequence of letters, combining marks and digits, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def get_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return distinct reviews that have a message and a valid date, with their label and title plus message as `text`."""
    commented_reviews = reviews.dropna(subset="review_comment_message").distinct()
    return commented_reviews.select(
        "review_id",
        "order_id",
        parse_timestamp("review_creation_date").alias("created_at"),
        satisfaction_label("review_score").alias("Satisfaction_Label"),
        concat_ws(" ", "review_comment_title", "review_comment_message").alias("text"),
    ).dropna(subset="created_at")


def _labels() -> Column:
    return lit(list(SATISFACTION_LABELS))


def _normalize_case(df: DataFrame) -> DataFrame:
    """Uppercase the text before the tokenizer lowercases it, so variants such as the German sharp s and "ss" match."""
    return df.withColumn("capitals", upper("text"))


def train_text_model(
    comments: DataFrame, model_dir: str, cutoff: date = TRAINING_CUTOFF
) -> None:
    """Train on labeled reviews from `get_commented_reviews` created before the cutoff, and save the model."""
    labeled = comments.filter(col("created_at") < lit(cutoff)).dropna(
        subset="Satisfaction_Label"
    )
    examples = labeled.select(
        "text",
        (array_position(_labels(), col("Satisfaction_Label")) - 1).alias("label"),
    )
    # Add each label's name as a synthetic example to keep class indices stable even if a class has no reviews.
    synthetic_examples = select_constants(
        comments.sparkSession, posexplode(_labels()).alias("label", "text")
    )
    training_df = examples.unionByName(synthetic_examples)
    stages = [
        RegexTokenizer(
            inputCol="capitals",
            outputCol="words",
            pattern=_TOKEN_PATTERN,
            gaps=False,
            toLowercase=True,
        ),
        HashingTF(inputCol="words", outputCol="buckets", numFeatures=HASH_BUCKETS),
        # Drop hash buckets unused in training; their smoothing counts would outweigh the observed counts.
        VarianceThresholdSelector(featuresCol="buckets", outputCol="features"),
        NaiveBayes(),
    ]
    with new_version(comments.sparkSession, model_dir) as version_dir:
        Pipeline(stages=stages).fit(_normalize_case(training_df)).save(version_dir)


def classify_comments(comments: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `predicted_label` for each `text`. Text with no tokens gets the most frequent label."""
    predictions = PipelineModel.load(
        get_latest_version_dir(comments.sparkSession, model_dir)
    ).transform(_normalize_case(comments))
    return predictions.select(
        *comments.columns,
        get(_labels(), col("prediction").cast("int")).alias("predicted_label")
    )


def filter_created_since(
    comments: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return reviews created on or after the cutoff date."""
    return comments.filter(col("created_at") >= lit(cutoff))
