"""Build evaluation data from the prediction log, handling reruns, duplicates and invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.numbers import is_finite, zero_if_null, truncate
from spyhop.sources.predictions import WHALE_TOPIC

TIER_TOPIC = "clv_tier"
AMOUNT_TOPIC = "clv_amount"


def latest_prediction() -> Column:
    """Aggregate to the latest ``report_date`` and that date's highest ``class_prediction``."""
    return F.max(F.struct("report_date", "class_prediction"))


def get_latest_whale_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the latest whale probability per model and user, as ``score``."""
    is_valid = F.col("class_prediction").between(0, 1)
    return _get_latest_predictions(
        prediction_log, WHALE_TOPIC, is_valid
    ).withColumnRenamed("prediction", "score")


def join_whale_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join scores to labels. Users not marked as whales get ``label`` 0."""
    is_whale = F.col("binaryclass_label").eqNullSafe(1).cast("int")
    return scores.join(labels.select("user_id", is_whale.alias("label")), "user_id")


def join_tier_labels(prediction_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the latest tier per model and user to its label. Null labels map to the lowest tier."""
    predictions = _get_latest_predictions(
        prediction_log, TIER_TOPIC, F.col("class_prediction").isin(0.0, 1.0, 2.0)
    )
    actuals = labels.select("user_id", zero_if_null("multiclass_label").alias("label"))
    return predictions.join(actuals.filter(F.col("label").between(0, 2)), "user_id")


def join_value_labels(prediction_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the latest amount per model and user to its label, truncated to an integer."""
    predictions = _get_latest_predictions(
        prediction_log, AMOUNT_TOPIC, is_finite(F.col("class_prediction"))
    )
    actuals = labels.select(
        "user_id", zero_if_null(truncate(F.col("reg_label"))).alias("label")
    )
    return predictions.join(actuals, "user_id")


def _get_latest_predictions(
    prediction_log: DataFrame, topic: str, is_valid: Column
) -> DataFrame:
    """Return the latest valid prediction per model and user for a topic.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    return (
        prediction_log.filter((F.col("topic_type") == topic) & is_valid)
        .groupBy("model_type", "user_id")
        .agg(latest_prediction()["class_prediction"].alias("prediction"))
    )
