"""Pre-deployment model evaluation report, written as a directory of small tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.evaluation.metrics import classification_report, confusion_matrix
from spyhop.evaluation.roc import (
    compute_auc,
    compute_roc_points,
    compute_cumulative_score_counts,
)
from spyhop.evaluation.thresholds import (
    DEFAULT_THRESHOLD,
    OUTCOMES,
    Nudge,
    select_most_profitable_threshold,
    count_outcomes_by_threshold,
)
from spyhop.models.explain import explain, compute_training_bins
from spyhop.models.problems import Problem
from spyhop.models.validation import (
    binary_fold_figures,
    cross_predict,
    regression_fold_figures,
)
from spyhop.operators.reshape import extremes, create_literal_df
from spyhop.plans.training import TrainingResult
from spyhop.scratch import materialize

EXPLAINED_PER_SIDE = 5

_CV_COLUMNS = [
    f"{metric}_{statistic}"
    for metric in ("accuracy", "f1", "precision", "recall")
    for statistic in ("mean", "std")
]
WHALE_SUMMARY_SCHEMA = ", ".join(
    [
        "drawn_users bigint, test_users bigint",
        *[f"{outcome} bigint" for outcome in OUTCOMES],
        "threshold double",
        *[f"tuned_{outcome} bigint" for outcome in OUTCOMES],
        "auc double",
        *[f"cv_{column} double" for column in _CV_COLUMNS],
    ]
)

Report = dict[str, DataFrame]


def write_report(
    training: TrainingResult, folder: str, nudge: Nudge = Nudge()
) -> Report:
    """Write each report table to ``folder/NAME``, which must not exist, and return them by name.

    Every report has ``top_features``. A whale model adds ``summary``, ``thresholds``,
    ``roc_curve``, ``roc_area``, ``cross_validation`` and ``explanations``. A tier model adds
    ``confusion``, ``classes`` and ``explanations``. A regression model adds ``cross_validation``.
    """
    if training.model is None:
        raise ValueError("the training run gave no model to report on")
    spark = training.examples.sparkSession
    problem = training.model.forest.problem

    def write_section(build_section: Callable[[TrainingResult], Report]) -> Report:
        written_tables = {}
        for name, df in build_section(training).items():
            df.write.parquet(f"{folder}/{name}")
            written_tables[name] = spark.read.schema(df.schema).parquet(
                f"{folder}/{name}"
            )
        return written_tables

    section_builders = {
        Problem.BINARY: [
            _report_top_features,
            _report_cross_validation,
            _report_explanations,
            _report_roc_and_thresholds,
        ],
        Problem.MULTICLASS: [
            _report_top_features,
            _report_explanations,
            _report_class_metrics,
        ],
        Problem.REGRESSION: [_report_top_features, _report_cross_validation],
    }[problem]
    report = {
        k: v
        for section in map_concurrently(spark, write_section, section_builders)
        for k, v in section.items()
    }
    if problem is Problem.BINARY:
        report |= write_section(
            lambda run: {"summary": _build_whale_summary(run, report, nudge)}
        )
    return report


def explain_extreme_users(
    training: TrainingResult,
    users_per_side: int = EXPLAINED_PER_SIDE,
    with_fit: bool = False,
) -> DataFrame:
    """Explain predictions for test users ranked highest and lowest on the most important feature."""
    forest = training.model.forest
    bins = training.model.bins or compute_training_bins(
        training.subset("train"), forest.inputs
    )
    users_df = extremes(
        training.subset("test"), forest.inputs[0], training.key, users_per_side
    )
    return explain(
        users_df, forest, bins, keep=["side", "place", training.key], with_fit=with_fit
    )


def _report_top_features(training: TrainingResult) -> Report:
    ranked_features = enumerate(
        zip(training.model.features, training.model.importances), start=1
    )
    rows = [
        (rank, f.name, f.label, importance) for rank, (f, importance) in ranked_features
    ]
    schema = "place int, feature string, readable_name string, importance double"
    return {
        "top_features": create_literal_df(
            training.examples.sparkSession, rows, schema
        ).coalesce(1)
    }


def _report_explanations(training: TrainingResult) -> Report:
    return {"explanations": explain_extreme_users(training, with_fit=True)}


def _report_cross_validation(training: TrainingResult) -> Report:
    forest = training.model.forest
    predictions_df = cross_predict(
        training.examples,
        forest.inputs,
        forest.problem,
        training.settings.forest,
        key=training.key,
    )
    compute_metrics = (
        binary_fold_figures
        if forest.problem is Problem.BINARY
        else regression_fold_figures
    )
    return {"cross_validation": compute_metrics(predictions_df)}


def _predict_test_set(training: TrainingResult) -> DataFrame:
    predictions_df = training.model.forest.predict(training.subset("test"))
    return materialize(predictions_df.select("label", "prediction"))


def _report_roc_and_thresholds(training: TrainingResult) -> Report:
    scores_df = _predict_test_set(training).withColumnRenamed("prediction", "score")
    cumulative_counts_df = compute_cumulative_score_counts(scores_df)
    return {
        "thresholds": count_outcomes_by_threshold(scores_df),
        "roc_curve": compute_roc_points(cumulative_counts_df),
        "roc_area": compute_auc(cumulative_counts_df),
    }


def _report_class_metrics(training: TrainingResult) -> Report:
    class_names = training.model.forest.problem.class_names
    confusion_df = confusion_matrix(_predict_test_set(training), class_names)
    return {
        "confusion": confusion_df,
        "classes": classification_report(confusion_df, class_names),
    }


def _build_whale_summary(
    training: TrainingResult, report: Report, nudge: Nudge
) -> DataFrame:
    default_row = (
        report["thresholds"].filter(F.col("threshold") == DEFAULT_THRESHOLD).first()
    )
    tuned_row = select_most_profitable_threshold(
        report["thresholds"], nudge=nudge
    ).first()
    summary_row = (
        training.examples.count(),
        sum(default_row[outcome] for outcome in OUTCOMES),
        *[default_row[outcome] for outcome in OUTCOMES],
        tuned_row.threshold,
        *[tuned_row[outcome] for outcome in OUTCOMES],
        report["roc_area"].first().auc,
        *report["cross_validation"].select(_CV_COLUMNS).first(),
    )
    return create_literal_df(
        training.examples.sparkSession, [summary_row], WHALE_SUMMARY_SCHEMA
    )
