"""Test that node ID caching, which speeds up training, does not change the fitted trees."""

import pytest

from spyhop.models import forest
from spyhop.models.problems import Problem
from tests.test_models import FEATURE_COLUMNS, planted


@pytest.mark.parametrize("problem", [Problem.BINARY, Problem.REGRESSION])
def test_node_id_caching_does_not_change_trees(spark, monkeypatch, problem):
    df = planted(spark, problem).selectExpr(
        "user_id", *FEATURE_COLUMNS, "int(label) label"
    )
    examples = forest.repartition_deterministically(df, 1500)
    settings = forest.ForestSettings(trees=4, max_depth=5)
    cached_model = forest.fit_forest(examples, FEATURE_COLUMNS, problem, settings).model

    uncached_estimator = forest._estimator(problem, settings).setCacheNodeIds(False)
    monkeypatch.setattr(forest, "_estimator", lambda *_: uncached_estimator)
    uncached_model = forest.fit_forest(
        examples, FEATURE_COLUMNS, problem, settings
    ).model
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
