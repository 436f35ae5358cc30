"""Select the most important of hundreds of generated features using forest importances."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.evaluation.roc import compute_auc, compute_cumulative_score_counts
from spyhop.models.forest import Forest, ForestSettings, is_trainable, fit_forest
from spyhop.models.problems import Problem
from spyhop.operators.reshape import create_literal_df, union_all
from spyhop.scratch import materialize

NUM_SELECTED_FEATURES = 20
ELIMINATION_SCHEMA = "round_number int, feature_count int, feature_names string"


def rank_features(
    examples: DataFrame,
    inputs: Sequence[str],
    problem: Problem,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, float]:
    """Return feature importances in descending order, or all zeros if the data is not trainable."""
    if not is_trainable(examples, problem):
        return dict.fromkeys(inputs, 0.0)
    return fit_forest(examples, inputs, problem, settings).importances()


def eliminate_features(
    examples: DataFrame,
    inputs: Sequence[str],
    problem: Problem,
    settings: ForestSettings = ForestSettings(),
    keep: int = NUM_SELECTED_FEATURES,
) -> Iterator[Forest]:
    """Run recursive feature elimination, halving the inputs each round until ``keep`` remain.

    Highly correlated features share importance, so several rounds rank them more fairly than one.
    """
    while True:
        forest = fit_forest(examples, inputs, problem, settings)
        yield forest
        if len(inputs) <= keep:
            return
        top_features = list(forest.importances())[
            : max(keep, math.ceil(len(inputs) / 2))
        ]
        inputs = [name for name in inputs if name in top_features]


def build_elimination_report(
    forests: Sequence[Forest], test_df: DataFrame
) -> DataFrame:
    """Report the ranked features and ``test_auc`` of each elimination round's whale classifier."""
    forests_by_round = dict(enumerate(forests, start=1))

    def score_round(round_number: int) -> DataFrame:
        predictions_df = (
            forests_by_round[round_number]
            .predict(test_df)
            .withColumn("round_number", F.lit(round_number))
        )
        return materialize(
            predictions_df.selectExpr("round_number", "label", "prediction AS score")
        )

    scores_df = union_all(
        map_concurrently(test_df.sparkSession, score_round, forests_by_round)
    )
    auc_df = compute_auc(
        compute_cumulative_score_counts(scores_df, ["round_number"]), ["round_number"]
    )
    rows = [
        (round_number, len(f.inputs), ",".join(f.importances()))
        for round_number, f in forests_by_round.items()
    ]
    return create_literal_df(test_df.sparkSession, rows, ELIMINATION_SCHEMA).join(
        auc_df.withColumnRenamed("auc", "test_auc"), "round_number", "left"
    )
