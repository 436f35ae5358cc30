"""Test random forests on synthetic data where only ``x1`` of six random features is predictive."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from spyhop.features.definitions import Stored
from spyhop.features.schema import Kind
from spyhop.functions.chance import uniform
from spyhop.models import selection, validation
from spyhop.models.explain import explain, compute_training_bins
from spyhop.models.forest import (
    Forest,
    ForestSettings,
    repartition_deterministically,
    fit_forest,
)
from spyhop.models.problems import Problem, with_targets
from spyhop.models.saved import Model
from spyhop.models.surrogate import fit_surrogates
from spyhop.operators.reshape import create_literal_df
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    get_physical_plan,
    rank_correlation,
    to_pandas,
)

FEATURE_COLUMNS = ["flat", "x3", "x2", "x1", "x4", "x5", "x6", "still"]
SMALL_SETTINGS = ForestSettings(trees=12, max_depth=6)
LABEL_EXPRS = {
    Problem.BINARY: "int(x1 > 0.75)",
    Problem.MULTICLASS: "int(3 * x1)",
    Problem.REGRESSION: "100 * x1",
}


def planted(spark, problem=Problem.BINARY, ids=(0, 1500)):
    random_features = {f"x{n}": uniform(n, "planted", "user_id") for n in range(1, 7)}
    users_df = spark.range(*ids).toDF("user_id").withColumns(random_features)
    return users_df.selectExpr(
        "*", "0 AS flat", "1.5D AS still", f"{LABEL_EXPRS[problem]} AS label"
    )


@pytest.fixture(scope="module")
def examples(spark):
    return repartition_deterministically(planted(spark), 1500)


@pytest.fixture(scope="module")
def forest(examples):
    return fit_forest(examples, FEATURE_COLUMNS, Problem.BINARY, SMALL_SETTINGS)


@pytest.mark.parametrize(
    ("problem", "quality"),
    [
        (Problem.BINARY, pairwise_auc),
        (
            Problem.MULTICLASS,
            lambda labels, predictions: (labels == predictions).mean(),
        ),
        (Problem.REGRESSION, rank_correlation),
    ],
)
def test_forest_ranks_predictive_feature_first_and_generalizes(spark, problem, quality):
    fitted = fit_forest(
        repartition_deterministically(planted(spark, problem), 1500),
        FEATURE_COLUMNS,
        problem,
        SMALL_SETTINGS,
    )
    importances = fitted.importances()
    assert next(iter(importances)) == "x1"
    unused = [name for name in FEATURE_COLUMNS if importances[name] == 0]
    assert {"flat", "still"} <= set(unused) and list(importances)[
        -len(unused) :
    ] == unused
    assert sum(importances.values()) == pytest.approx(1)
    holdout_pdf = to_pandas(fitted.predict(planted(spark, problem, ids=(2000, 2500))))
    assert quality(holdout_pdf.label, holdout_pdf.prediction) > 0.95


@pytest.mark.parametrize("problem", [Problem.BINARY, Problem.REGRESSION])
def test_fitted_trees_are_loaded_lazily_from_jvm(examples, problem):
    model = fit_forest(examples, FEATURE_COLUMNS, problem, SMALL_SETTINGS).model
    assert "trees" not in vars(model)
    assert (
        sum(tree.numNodes for tree in model.trees)
        == model.totalNumNodes
        > SMALL_SETTINGS.trees
    )


def test_forest_is_independent_of_input_partitioning(spark):
    df = planted(spark, ids=(0, 6000))
    first, second = (
        fit_forest(
            repartition_deterministically(input_df, 6000),
            FEATURE_COLUMNS,
            Problem.BINARY,
            SMALL_SETTINGS,
        )
        for input_df in (df.repartition(7), df.orderBy("x2"))
    )
    assert first.importances() == second.importances()


def test_predict_avoids_shuffle_and_works_after_observed_query(spark, forest, examples):
    observation = Observation()
    examples.observe(observation, F.count("*")).collect()
    predictions_df = forest.predict(examples)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert to_pandas(predictions_df).prediction.between(0, 1).all()


def test_predict_handles_values_outside_float32_range(spark, forest):
    extreme_df = planted(spark, ids=(0, 2)).withColumn(
        "x1", (F.col("user_id") - 0.5) * 1e300
    )
    low, high = to_pandas(forest.predict(extreme_df)).sort_values("user_id").prediction
    assert low < 0.5 < high


def test_single_class_returns_zero_importances_in_input_order(examples):
    ranked = selection.rank_features(
        examples.withColumn("label", F.lit(1)), FEATURE_COLUMNS, Problem.BINARY
    )
    assert list(ranked.items()) == [(name, 0) for name in FEATURE_COLUMNS]


def test_feature_elimination_keeps_top_half_by_importance(examples):
    feature_columns = FEATURE_COLUMNS[1:]
    forests = list(
        selection.eliminate_features(
            examples, feature_columns, Problem.BINARY, SMALL_SETTINGS, keep=3
        )
    )
    assert [len(forest.inputs) for forest in forests] == [7, 4, 3]
    for before, after in zip(forests, forests[1:]):
        assert set(after.inputs) == set(list(before.importances())[: len(after.inputs)])


def test_failed_save_preserves_previous_model(
    spark, forest, examples, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Model.load(spark, model_dir)
    features = [Stored(name, name, Kind.NUMERIC) for name in FEATURE_COLUMNS]
    model = Model(
        features,
        [0.125] * 8,
        forest,
        14,
        compute_training_bins(examples, FEATURE_COLUMNS),
    )
    model.save(spark, model_dir)

    monkeypatch.setattr(Forest, "save", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        Model(features[::-1], [0.125] * 8, forest, 7).save(spark, model_dir)

    loaded = Model.load(spark, model_dir)
    assert (loaded.features, loaded.observed_days, loaded.bins) == (
        features,
        14,
        model.bins,
    )
    assert_same_rows(loaded.forest.predict(examples), forest.predict(examples))


def test_rejects_unknown_problem_type(examples):
    with pytest.raises(ValueError, match="unknown problem type 'ranking'"):
        with_targets(examples, examples, ["ranking"])


def test_regression_target_truncation_is_optional(spark):
    labels_df = create_literal_df(
        spark, [(-1.7,), (float("nan"),), (None,)], "reg_label double"
    )
    targets = labels_df.select(
        Problem.REGRESSION.target(), Problem.REGRESSION.target(False)
    ).collect()
    assert list(map(tuple, targets)) == [(-1, -1.7), (0, 0), (0, 0)]


def test_cross_validation_scores_random_labels_at_chance_level(examples):
    random_labels_df = examples.withColumn(
        "label", (uniform(0, "coin", "user_id") < 0.5).cast("int")
    )
    deep_settings = ForestSettings(trees=12, max_depth=12)
    in_sample_pdf = to_pandas(
        fit_forest(
            random_labels_df, FEATURE_COLUMNS, Problem.BINARY, deep_settings
        ).predict(random_labels_df)
    )
    out_of_fold_pdf = to_pandas(
        validation.cross_predict(
            random_labels_df, FEATURE_COLUMNS, Problem.BINARY, deep_settings
        )
    )
    assert pairwise_auc(in_sample_pdf.label, in_sample_pdf.prediction) > 0.9
    assert pairwise_auc(
        out_of_fold_pdf.label, out_of_fold_pdf.prediction
    ) == pytest.approx(0.5, abs=0.06)
    assert sorted(out_of_fold_pdf.user_id) == list(range(1500))


def test_own_label_does_not_leak_into_out_of_bag_prediction(examples):
    flipped_df = examples.withColumn(
        "label", F.expr("if(user_id = 5, 1 - label, label)")
    )
    before, after = (
        to_pandas(
            validation.out_of_bag_predict(
                df, FEATURE_COLUMNS, Problem.BINARY, SMALL_SETTINGS
            )
        )
        .set_index("user_id")
        .sort_index()
        for df in (examples, flipped_df)
    )
    assert before.prediction[5] == after.prediction[5]
    assert not before.prediction.equals(after.prediction)
    assert (before.prediction.isna() == (before.oob_trees == 0)).all()


def test_out_of_bag_predict_supports_multiclass(spark):
    df = planted(spark, Problem.MULTICLASS)
    oob_pdf = to_pandas(
        validation.out_of_bag_predict(
            df, FEATURE_COLUMNS, Problem.MULTICLASS, SMALL_SETTINGS
        )
    )
    assert (oob_pdf.prediction.isna() == (oob_pdf.oob_trees == 0)).all()
    assert (oob_pdf.prediction == oob_pdf.label).mean() > 0.9


def test_explanations_rank_predictive_feature_first_and_are_stable_across_seeds(
    examples, forest
):
    bins = compute_training_bins(examples, FEATURE_COLUMNS)
    whales_df = examples.where("x1 > 0.9")
    first, second = (
        to_pandas(explain(whales_df, forest, bins, seed=seed)) for seed in (1, 2)
    )
    top_features = first[first.weight_rank == 1].merge(
        second[second.weight_rank == 1], on="user_id"
    )
    assert len(first) == 5 * len(top_features) == 5 * whales_df.count()
    assert set(zip(top_features.feature_x, top_features.class_name_x)) == {
        ("x1", "whale")
    }
    assert (
        top_features.bin_low_x.between(0.7, 0.8).all()
        and top_features.bin_high_x.isna().all()
    )
    assert (top_features.weight_x > 0.5).all()
    assert (
        (top_features.weight_x - top_features.weight_y).abs().between(1e-9, 0.05).all()
    )


def test_explain_avoids_shuffle_and_uses_one_python_udf_step(examples, forest):
    plan = get_physical_plan(
        explain(examples, forest, compute_training_bins(examples, FEATURE_COLUMNS))
    )
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1


def fit_weighted_least_squares(features, outputs, sample_weights, penalty):
    """Fit ridge with an unpenalized intercept; return weighted squared error and coefficients."""
    sqrt_weights = np.sqrt(sample_weights)
    design = np.column_stack([sqrt_weights, features * sqrt_weights[:, None]])
    penalty_matrix = np.sqrt(penalty) * np.eye(design.shape[1])[1:]
    target = np.concatenate([outputs * sqrt_weights, np.zeros(len(penalty_matrix))])
    coefficients = np.linalg.lstsq(
        np.vstack([design, penalty_matrix]), target, rcond=None
    )[0]
    return ((design @ coefficients - outputs * sqrt_weights) ** 2).sum(), coefficients


def test_surrogates_match_brute_force_forward_selection():
    rng = np.random.default_rng(3)
    neighbours = rng.integers(0, 4, (20, 600))
    neighbours[4] = 0
    whale_scores = (
        rng.normal(size=20) @ (neighbours == 3) / 10 + rng.normal(size=600) / 20
    )
    outputs = np.stack([1 - whale_scores, whale_scores])
    user_bins = rng.integers(0, 4, (6, 20))[[0, 1, 2, 3, 4, 5, 0]]
    classes = np.arange(7) % 2
    feature_indices, weights, intercepts, r2 = fit_surrogates(
        user_bins, classes, neighbours, outputs, 5
    )

    for user, bins in enumerate(user_bins):
        same_bin = (neighbours.T == bins).astype(float)
        fit_args = outputs[classes[user]], np.exp(-(20 - same_bin.sum(axis=1)) / 22.5)
        selected = []
        for _ in range(5):
            errors = {
                candidate: fit_weighted_least_squares(
                    same_bin[:, [*selected, candidate]], *fit_args, penalty=0
                )[0]
                for candidate in set(range(20)) - set(selected)
            }
            selected.append(min(errors, key=errors.get))
        error, coefficients = fit_weighted_least_squares(
            same_bin[:, selected], *fit_args, penalty=1
        )
        baseline_error = fit_weighted_least_squares(
            same_bin[:, []], *fit_args, penalty=1
        )[0]
        slopes = coefficients[1:]
        assert intercepts[user] == pytest.approx(coefficients[0])
        assert r2[user] == pytest.approx(1 - error / baseline_error)
        order = np.argsort(-np.abs(slopes))
        assert list(feature_indices[user]) == [selected[index] for index in order]
        assert weights[user] == pytest.approx(slopes[order])


def test_surrogates_select_distinct_features_with_zero_weights_on_constant_input():
    zeros = np.zeros((6, 50), dtype=int)
    feature_indices, weights, *_ = fit_surrogates(
        zeros.T[:1], np.array([0]), zeros, np.ones((2, 50)), 5
    )
    assert len(set(feature_indices[0])) == 5
    assert weights[0] == pytest.approx(0)
