"""Test that folds that saturate the cluster are fitted sequentially to avoid memory contention."""

from spyhop.models import forest, validation
from spyhop.models.problems import Problem
from spyhop.scratch import materialize
from tests.test_models import FEATURE_COLUMNS, planted


def test_folds_that_saturate_cluster_are_fitted_sequentially(spark, monkeypatch):
    row_count = 30 * spark.sparkContext.defaultParallelism
    active_fits, concurrent_counts = [], []

    def tracked_fit(*args):
        active_fits.append(None)
        concurrent_counts.append(len(active_fits))
        fitted = forest.fit_forest(*args)
        active_fits.pop()
        return fitted

    monkeypatch.setattr(forest, "_TASK_ROWS", 10)
    monkeypatch.setattr(validation, "fit_forest", tracked_fit)
    examples = materialize(planted(spark, ids=(0, row_count)))
    settings = forest.ForestSettings(trees=2, max_depth=1)
    predictions_df = validation.cross_predict(
        examples, FEATURE_COLUMNS, Problem.BINARY, settings, folds=2
    )
    assert concurrent_counts == [1, 1]
    assert sorted(row.user_id for row in predictions_df.dropna().collect()) == list(
        range(row_count)
    )
