"""Compute out-of-sample predictions using k-fold cross-validation or out-of-bag estimation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.concurrency import PARALLEL_JOBS, map_concurrently
from spyhop.evaluation.metrics import (
    BINARY_METRICS,
    count_binary_outcomes,
    regression_metrics,
    with_binary_metrics,
)
from spyhop.functions.chance import bootstrap_count
from spyhop.functions.numbers import deviation
from spyhop.models.forest import (
    Forest,
    ForestSettings,
    repartition_deterministically,
    fit_forest,
    assemble_features,
)
from spyhop.models.problems import Problem
from spyhop.operators.reshape import create_literal_df, union_all
from spyhop.operators.sampling import NUM_FOLDS, assign_folds
from spyhop.scratch import materialize

# Enough tasks per core to keep the cluster busy while one fit waits on a straggler.
_TASKS_PER_CORE = 3


def cross_predict(
    examples: DataFrame,
    inputs: Sequence[str],
    problem: Problem,
    settings: ForestSettings = ForestSettings(),
    folds: int = NUM_FOLDS,
    key: str = "user_id",
) -> DataFrame:
    """Return each user's ``fold``, ``label`` and out-of-fold ``prediction``.

    Folds are stratified by class. All metrics derive from these predictions, so there is one fit
    per fold. Each fit caches its own copy of the rows, so concurrency is limited to what keeps
    the cores busy. Materialize the examples first.
    """
    strata = ["label"] if problem.class_names else []
    folds_df = assign_folds(
        assemble_features(examples, inputs, [key]), key, strata, folds, settings.seed
    )
    folds_df = repartition_deterministically(folds_df, examples.count(), key)

    def predict_fold(fold: int) -> DataFrame:
        test_df = folds_df.filter(F.col("fold") == fold)
        train_df = folds_df.filter(F.col("fold") != fold)
        if train_df.isEmpty():
            predictions_df = test_df.withColumn(
                "prediction", F.lit(None).cast("double")
            )
        else:
            predictions_df = fit_forest(train_df, inputs, problem, settings).predict(
                test_df
            )
        # Materialize each fold; otherwise every task of the union would include all the forests.
        return materialize(predictions_df.select(key, "fold", "label", "prediction"))

    spark = examples.sparkSession
    max_concurrency = _max_concurrent_fits(folds_df)
    return union_all(
        map_concurrently(spark, predict_fold, range(1, folds + 1), max_concurrency)
    )


def binary_fold_figures(predictions: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Compute per-fold confusion counts and metrics, with each metric's ``_mean`` and ``_std``."""
    outcomes_df = count_binary_outcomes(
        predictions.withColumnRenamed("prediction", "score"), ["fold"]
    )
    fold_ids_df = create_literal_df(
        predictions.sparkSession, zip(range(1, folds + 1)), "fold int"
    )
    metrics_df = with_binary_metrics(
        fold_ids_df.join(outcomes_df, "fold", "left").fillna(0)
    )
    return _with_fold_summary(metrics_df, BINARY_METRICS)


def regression_fold_figures(predictions: DataFrame) -> DataFrame:
    """Compute per-fold ``rmse`` and ``r2``, with their ``_mean`` and ``_std`` across folds."""
    metrics_df = regression_metrics(predictions, ["fold"])
    return _with_fold_summary(
        metrics_df.withColumnRenamed("case_count", "fold_users"), ["r2", "rmse"]
    )


def out_of_bag_predict(
    examples: DataFrame,
    inputs: Sequence[str],
    problem: Problem,
    settings: ForestSettings = ForestSettings(),
    key: str = "user_id",
) -> DataFrame:
    """Return each user's ``label``, out-of-bag tree count ``oob_trees`` and OOB ``prediction``.

    MLlib does not expose which rows a tree sampled, so each tree is fitted separately on a
    bootstrap sample derived from the user key. All trees then score the rows in one pass without
    a shuffle. The fits share one cached copy of the rows, but each also caches its own sample, so
    concurrency is limited to what keeps the cores busy. Materialize the examples first.
    """
    sample_counts = [
        bootstrap_count(settings.seed, f"bag {n}", key) for n in range(settings.trees)
    ]
    num_rows, *sample_sizes = examples.agg(
        F.count("*"), *map(F.sum, sample_counts)
    ).first()
    examples = repartition_deterministically(
        assemble_features(examples, inputs, [key]), num_rows, key
    )
    tree_ids = [tree_id for tree_id, size in enumerate(sample_sizes) if size]

    def fit_tree(tree_id: int) -> Forest:
        tree_settings = replace(settings, trees=1, seed=settings.seed + tree_id)
        return fit_forest(
            examples,
            inputs,
            problem,
            tree_settings,
            sample_counts=sample_counts[tree_id],
        )

    spark = examples.sparkSession
    fit_slots = spark.sparkContext.defaultParallelism // max(
        examples.rdd.getNumPartitions(), 1
    )
    examples.persist().count()
    try:
        trees = map_concurrently(
            spark, fit_tree, tree_ids, max(fit_slots, _max_concurrent_fits(examples))
        )
    finally:
        examples.unpersist()

    scored_df = examples
    for tree_id, tree in zip(tree_ids, trees):
        scored_df = tree.outputs(scored_df, f"_tree_{tree_id}")

    votes = F.array(
        *[F.when(sample_counts[n] == 0, F.col(f"_tree_{n}")) for n in tree_ids]
    )
    mean_outputs = [
        F.expr(
            f"try_divide(aggregate(votes, 0D, (sum, vote) -> sum + vote[{n}]), size(votes))"
        )
        for n in range(len(problem.class_names) or 1)
    ]
    return scored_df.withColumn(
        "votes", F.array_compact(votes.cast("array<array<double>>"))
    ).select(
        key,
        "label",
        F.size("votes").alias("oob_trees"),
        problem.prediction(F.array(*mean_outputs)).alias("prediction"),
    )


def _max_concurrent_fits(examples: DataFrame) -> int:
    """Return how many concurrent fits keep the cores busy, given the repartitioned ``examples``."""
    target_tasks = (
        _TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        math.ceil(target_tasks / max(examples.rdd.getNumPartitions(), 1)), PARALLEL_JOBS
    )


def _with_fold_summary(folds: DataFrame, metrics: Sequence[str]) -> DataFrame:
    summary_exprs = {
        f"{metric}_{suffix}": agg_func(F.col(metric))
        for metric in metrics
        for suffix, agg_func in (("mean", F.avg), ("std", deviation))
    }
    return folds.agg(
        F.collect_list(F.struct(*folds.columns)).alias("folds"),
        *[expr.alias(name) for name, expr in summary_exprs.items()],
    ).select(F.inline("folds"), *summary_exprs)
