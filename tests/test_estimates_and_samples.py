"""Check approximate and sampling queries against exact results and error bounds."""

import numpy as np
import pytest

from spyhop.queries.distributions import quartile_edges_approx
from spyhop.queries.evaluation import roc_curve_approx
from spyhop.queries.preparation import (
    cohort_cap_sample,
    cohort_distinct_approx,
    train_test_split,
)
from tests.helpers import run_reference_sql, to_pandas


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(name, data_dir):
    return run_reference_sql(name, data_dir).to_pandas()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = (
        exact("exact_cohort_distinct_counts", data_dir).set_index("cohort").sort_index()
    )
    actual = (
        to_pandas(cohort_distinct_approx(spark, data_dir))
        .set_index("cohort")
        .sort_index()
    )
    assert actual.user_count.equals(expected.user_count)
    assert ((actual - expected).abs() <= np.maximum(2, 0.05 * expected)).all(axis=None)
    assert ((actual == 0) == (expected == 0)).all(axis=None)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    features = exact("trade_aggregates", data_dir)
    actual = to_pandas(quartile_edges_approx(spark, data_dir))
    assert len(actual) == (18 * 3 if len(features) else 0)
    for row in actual.itertuples():
        values = features[row.feature]
        quantile = row.quartile / 4
        assert row.user_count == len(values)
        assert (values < row.edge - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.edge + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_roc_curve_matches_exact_curve_within_tolerance(spark, data_dir):
    exact_curves = exact("roc_curve", data_dir)
    exact_aucs = exact("roc_auc", data_dir).dropna(subset="auc")
    actual = to_pandas(roc_curve_approx(spark, data_dir)).sort_values("fpr_percent")
    assert set(actual.model_type) == set(exact_aucs.model_type)
    for model in exact_aucs.itertuples():
        points, curve = (
            pdf[pdf.model_type == model.model_type] for pdf in (actual, exact_curves)
        )
        assert list(points.fpr_percent) == list(range(101))
        assert points.tpr.is_monotonic_increasing
        for point in points.itertuples():
            min_tpr, max_tpr = (
                np.max(
                    curve.tpr[curve.fpr <= point.fpr_percent / 100 + tolerance].values,
                    initial=0,
                )
                for tolerance in (-0.001, 0.001)
            )
            assert min_tpr - 0.001 <= point.tpr <= max_tpr + 0.001
            assert point.auc == pytest.approx(model.auc, abs=0.002)
            assert (point.whales, point.non_whales) == (model.whales, model.non_whales)


def test_cohort_sample_size_is_min_of_cap_and_member_count(spark, data_dir):
    members = exact("members", data_dir).groupby("cohort_start").user_id.apply(set)
    samples = to_pandas(cohort_cap_sample(spark, data_dir)).groupby(
        ["cohort_size", "cohort_start"]
    )
    assert set(samples.groups) == {
        (cap, cohort) for cap in (10, 3000) for cohort in members.index
    }
    for (cap, cohort), sample in samples:
        expected_count = min(cap, len(members[cohort]))
        assert sorted(sample.draw_number) == list(range(1, expected_count + 1))
        assert len(set(sample.user_id) & members[cohort]) == expected_count
        assert set(sample.cohort_users) == {len(members[cohort])}


def test_train_test_split_is_approximately_70_30_per_cohort(spark, large_dir):
    split = to_pandas(train_test_split(spark, large_dir))
    assert set(split.subset) == {"train", "test"}
    cohorts = split.merge(exact("members", large_dir)).groupby("cohort_start").subset
    for subsets in [split.subset, *(subsets for _, subsets in cohorts)]:
        assert (subsets == "test").mean() == pytest.approx(
            0.3, abs=2 / np.sqrt(len(subsets))
        )
