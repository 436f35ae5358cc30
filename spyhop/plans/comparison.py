"""Select the production whale model from candidates trained on the same data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.evaluation.roc import compute_auc, compute_cumulative_score_counts
from spyhop.models.forest import ForestSettings, fit_forest
from spyhop.models.problems import Problem
from spyhop.operators.reshape import union_all
from spyhop.plans.training import TrainingResult
from spyhop.scratch import materialize

VALIDATION_FRACTION = 0.25
CANDIDATES = {
    "forest_5": ForestSettings(max_depth=5),
    "forest_10": ForestSettings(max_depth=10),
    "forest_30": ForestSettings(max_depth=30),
    "boosted": ForestSettings(trees=300, max_depth=3, learning_rate=0.05),
}


def compare_models(
    training: TrainingResult,
    model_dir: str | None = None,
    candidates: Mapping[str, ForestSettings] = CANDIDATES,
) -> DataFrame:
    """Fit each candidate on the run's training set and selected features, and save the best.

    The best candidate has the highest validation ROC AUC, so train with a ``validation_share``.
    Ties are broken by candidate order, and the test set is not used for selection. The result has
    every row's ``subset``, ``label`` and ``score`` for each ``candidate``, plus ``validation_auc``
    and ``chosen``. If AUC is undefined for every candidate, none is selected.
    """
    if training.settings.problem is not Problem.BINARY:
        raise ValueError("only whale models have a ROC area to be compared by")

    def evaluate(
        settings: ForestSettings,
    ) -> tuple[TrainingResult, DataFrame, float | None]:
        refitted = _refit(training, settings)
        scores_df = materialize(
            refitted.outcomes().withColumnRenamed("prediction", "score")
        )
        validation_df = scores_df.filter("subset = 'validation' AND score IS NOT NULL")
        return (
            refitted,
            scores_df,
            compute_auc(compute_cumulative_score_counts(validation_df)).first().auc,
        )

    results = map_concurrently(
        training.drawn.sparkSession, evaluate, candidates.values()
    )
    runs, score_dfs, aucs = (dict(zip(candidates, values)) for values in zip(*results))
    candidates_with_auc = [name for name in candidates if aucs[name] is not None]
    best_name = max(candidates_with_auc, key=aucs.get, default=None)
    if best_name is not None:
        runs[best_name].save(model_dir)
    return union_all(
        score_dfs[name].select(
            F.lit(name).alias("candidate"),
            "*",
            F.lit(aucs[name]).cast("double").alias("validation_auc"),
            F.lit(name == best_name).alias("chosen"),
        )
        for name in candidates
    )


def _refit(training: TrainingResult, settings: ForestSettings) -> TrainingResult:
    model = training.model
    if model is None or settings == training.settings.forest:
        return training
    forest = fit_forest(
        training.subset("train"), model.forest.inputs, Problem.BINARY, settings
    )
    return replace(training, model=replace(model, forest=forest))
