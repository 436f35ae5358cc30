"""Confusion matrices and standard classification and regression metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.evaluation.thresholds import DEFAULT_THRESHOLD, OUTCOMES, predict_class
from spyhop.functions.numbers import divide_or_zero, variance

CLASS_METRICS = ("precision", "recall", "f1")
BINARY_METRICS = ("accuracy", *CLASS_METRICS)


def count_binary_outcomes(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` at the given threshold."""
    predicted = predict_class(F.col("score"), threshold)
    return predictions.groupBy(*group_cols).agg(
        *[
            F.count_if(
                (F.col("label") == actual_class) & (predicted == predicted_class)
            ).alias(outcome)
            for outcome, (actual_class, predicted_class) in OUTCOMES.items()
        ]
    )


def with_binary_metrics(outcomes: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1. A zero denominator gives 0."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    metrics = _class_metrics(tp, predicted=tp + fp, support=tp + fn)
    return outcomes.withColumns(
        {"accuracy": divide_or_zero(tp + tn, tn + fp + fn + tp), **metrics}
    )


def confusion_matrix(
    predictions: DataFrame, class_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``user_count`` per ``actual`` and ``predicted`` class, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.expr(f"count_if(label = {row} AND prediction = {column}) AS user_count"),
        )
        for row, actual in enumerate(class_names)
        for column, predicted in enumerate(class_names)
    ]
    return (
        predictions.groupBy(*group_cols)
        .agg(F.array(*cells).alias("cells"))
        .select(*group_cols, F.inline("cells"))
    )


def classification_report(
    confusion: DataFrame, class_names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize a :func:`confusion_matrix` as one row per ``tier`` plus an ``average`` row.

    Each class row has its ``support``, a breakdown into ``predicted_`` counts, and its metrics.
    The average row sums the counts and weights the metrics by support.
    """
    count_cols = ["support", *[f"predicted_{name}" for name in class_names]]
    is_actual = F.col("actual") == F.col("tier")
    is_predicted = F.col("predicted") == F.col("tier")

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("user_count")))

    metrics = _class_metrics(
        count_users(is_actual & is_predicted),
        count_users(is_predicted),
        count_users(is_actual),
    )
    per_class = (
        confusion.withColumn(
            "tier", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*group_cols, "tier")
        .agg(
            count_users(is_actual).alias("support"),
            *[
                count_users(is_actual & (F.col("predicted") == n)).alias(
                    f"predicted_{n}"
                )
                for n in class_names
            ],
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    weight = F.when(F.col("tier") == "average", F.col("support")).otherwise(1)
    return (
        per_class.withColumn("tier", F.explode(F.array("tier", F.lit("average"))))
        .groupBy(*group_cols, "tier")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            *[
                divide_or_zero(F.sum(weight * F.col(n)), F.sum(weight)).alias(n)
                for n in CLASS_METRICS
            ],
        )
    )


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``case_count``, ``label_variance``, ``rmse`` and ``r2`` (null for constant labels)."""
    error = F.col("prediction") - F.col("label")
    mse = F.avg(error * error)
    label_variance = variance(F.col("label"))
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("case_count"),
        label_variance.alias("label_variance"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, label_variance)).alias("r2"),
    )


def _class_metrics(
    true_positives: Column, predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(true_positives, predicted),
        "recall": divide_or_zero(true_positives, support),
        "f1": divide_or_zero(2 * true_positives, predicted + support),
    }
