"""Evaluation metrics and profit for every model in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.labels import TIER_NAMES
from spyhop.entities.population import Population
from spyhop.evaluation import logged, metrics, roc, thresholds
from spyhop.periods import DateRange
from spyhop.queries.standard import ROLLING_CALENDAR
from spyhop.scratch import materialize
from spyhop.sources.tables import RawTables

_BY_MODEL = ["model_type"]
_NUDGE = thresholds.Nudge()


def threshold_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and nudge profit at thresholds 0.1 to 0.9."""
    confusion_counts = thresholds.count_outcomes_by_threshold(
        _load_whale_cases(spark, data_dir), _BY_MODEL
    )
    return confusion_counts.filter(F.col("tenths") > 0).withColumn(
        "profit", _NUDGE.profit()
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most profitable threshold and its profit.

    Both are 0 if no threshold is profitable.
    """
    confusion_counts = thresholds.count_outcomes_by_threshold(
        _load_whale_cases(spark, data_dir), _BY_MODEL
    )
    return thresholds.select_most_profitable_threshold(
        confusion_counts, _BY_MODEL, _NUDGE
    ).select(
        "model_type",
        F.expr("tn + fp + fn + tp AS case_count"),
        "threshold",
        F.when(F.col("profitable"), _NUDGE.profit()).otherwise(0).alias("profit"),
        "profitable",
    )


def whale_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's whale confusion matrix at 0.5 and at its most profitable threshold."""
    confusion_counts = thresholds.count_outcomes_by_threshold(
        _load_whale_cases(spark, data_dir), _BY_MODEL
    )
    return thresholds.compute_confusion_by_stage(confusion_counts, _BY_MODEL, _NUDGE)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and whale-class support, precision, recall and F1 at 0.5."""
    confusion_counts = metrics.count_binary_outcomes(
        _load_whale_cases(spark, data_dir), _BY_MODEL
    )
    return metrics.with_binary_metrics(confusion_counts).select(
        "model_type", F.expr("tp + fn AS support"), *metrics.CLASS_METRICS, "accuracy"
    )


def nudge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which scored users to nudge, using each model's most profitable threshold."""
    tables = RawTables.in_folder(spark, data_dir)
    scores = materialize(logged.get_latest_whale_scores(tables["prediction_log"]))
    labelled_scores = logged.join_whale_labels(scores, tables["user_labels"])
    return thresholds.compute_nudge_decisions(
        scores, labelled_scores, _BY_MODEL, _NUDGE
    )


def monthly_backtest_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's profit with a threshold tuned on its training range."""
    signup_range = DateRange(
        ROLLING_CALENDAR.trained_signups().first, ROLLING_CALENDAR.scored_signups().last
    )
    users = Population.of(
        RawTables.in_folder(spark, data_dir)["app_users"], signup_range
    ).users
    labelled_scores = _load_whale_cases(spark, data_dir).join(
        users.select("user_id", "cohort_start"), "user_id"
    )
    return thresholds.backtest_thresholds(
        labelled_scores, _BY_MODEL, ROLLING_CALENDAR, _NUDGE
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return roc.compute_roc_points(
        roc.compute_cumulative_score_counts(
            _load_whale_cases(spark, data_dir), _BY_MODEL
        ),
        _BY_MODEL,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC.

    ``auc`` uses the raw scores; ``decision_auc`` uses decisions at the most profitable threshold.
    """
    labelled_scores = materialize(_load_whale_cases(spark, data_dir).drop("user_id"))
    auc_df = roc.compute_auc(
        roc.compute_cumulative_score_counts(labelled_scores, _BY_MODEL), _BY_MODEL
    )
    confusion_counts = thresholds.count_outcomes_by_threshold(
        labelled_scores, _BY_MODEL
    )
    return auc_df.join(
        thresholds.select_most_profitable_threshold(
            confusion_counts, _BY_MODEL, _NUDGE
        ),
        _BY_MODEL,
    ).select(
        "model_type",
        F.expr("tp + fn AS whales"),
        F.expr("tn + fp AS non_whales"),
        "auc",
        "threshold",
        roc.binary_decision_auc().alias("decision_auc"),
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve and AUC with 101 points, regardless of user count."""
    return roc.compute_approx_roc_curve(_load_whale_cases(spark, data_dir), _BY_MODEL)


def tier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value-tier confusion matrix for each three-class model."""
    tables = RawTables.in_folder(spark, data_dir)
    labelled_predictions = logged.join_tier_labels(
        tables["prediction_log"], tables["user_labels"]
    )
    return metrics.confusion_matrix(labelled_predictions, TIER_NAMES, _BY_MODEL)


def tier_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-tier and weighted-average precision, recall and F1 for each three-class model."""
    confusion = tier_confusion_matrix(spark, data_dir)
    report = metrics.classification_report(confusion, TIER_NAMES, _BY_MODEL)
    return report.select("model_type", "tier", "support", *metrics.CLASS_METRICS)


def value_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each customer value regression model."""
    tables = RawTables.in_folder(spark, data_dir)
    labelled_predictions = logged.join_value_labels(
        tables["prediction_log"], tables["user_labels"]
    )
    return metrics.regression_metrics(labelled_predictions, _BY_MODEL).drop(
        "label_variance"
    )


def _load_whale_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables.in_folder(spark, data_dir)
    return logged.join_whale_labels(
        logged.get_latest_whale_scores(tables["prediction_log"]), tables["user_labels"]
    )
