"""Check that trees whose samples each saturate the cluster do not compete for memory."""

from spyhop.models import forest, validation
from spyhop.models.problems import Problem
from spyhop.scratch import materialize
from tests.test_models import FEATURE_COLUMNS, planted


def test_trees_that_saturate_the_cluster_are_fitted_sequentially(spark, monkeypatch):
    n_rows = 30 * spark.sparkContext.defaultParallelism
    active_fits, concurrent_fit_counts = [], []

    def fit_and_track_concurrency(*args, **kwargs):
        active_fits.append(None)
        concurrent_fit_counts.append(len(active_fits))
        model = forest.fit_forest(*args, **kwargs)
        active_fits.pop()
        return model

    monkeypatch.setattr(forest, "_TASK_ROWS", 10)
    monkeypatch.setattr(validation, "fit_forest", fit_and_track_concurrency)
    train_df = materialize(planted(spark, Problem.REGRESSION, ids=(0, n_rows)))
    settings = forest.ForestSettings(trees=3, max_depth=1)
    predictions = validation.out_of_bag_predict(
        train_df, FEATURE_COLUMNS, Problem.REGRESSION, settings
    ).collect()
    assert concurrent_fit_counts == [1, 1, 1]
    assert sorted(row.user_id for row in predictions) == list(range(n_rows))
    assert all((row.prediction is None) == (row.oob_trees == 0) for row in predictions)
