"""Check threshold selection and classification metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from spyhop.evaluation.metrics import count_binary_outcomes, with_binary_metrics
from spyhop.evaluation.roc import (
    compute_auc,
    compute_roc_points,
    binary_decision_auc,
    compute_cumulative_score_counts,
)
from spyhop.evaluation.thresholds import (
    Nudge,
    select_most_profitable_threshold,
    count_outcomes_by_threshold,
)
from spyhop.operators.reshape import create_literal_df


@pytest.fixture
def cases(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.5), (1, 0.3), (0, 0.3), (0, 0.1)]
    return create_literal_df(spark, rows, "label int, score double")


def test_profit_at_each_threshold(cases):
    outcomes_df = (
        count_outcomes_by_threshold(cases).filter("tenths > 0").orderBy("tenths")
    )
    profits = [row[0] for row in outcomes_df.select(Nudge().profit()).collect()]
    assert profits == [50, 50, 15, 15, 20, -20, -20, -20, -60]


def test_profit_tie_selects_lowest_threshold(cases):
    best = (
        select_most_profitable_threshold(count_outcomes_by_threshold(cases))
        .withColumn("area", binary_decision_auc())
        .first()
    )
    assert (best.threshold, best.profitable, best.area) == (
        0.1,
        True,
        pytest.approx(2 / 3),
    )


def test_higher_nudge_cost_raises_threshold(cases):
    assert (
        select_most_profitable_threshold(
            count_outcomes_by_threshold(cases), nudge=Nudge(25, 20)
        )
        .first()
        .threshold
        == 0.5
    )


def test_threshold_is_zero_when_none_is_profitable(cases):
    best = select_most_profitable_threshold(
        count_outcomes_by_threshold(cases.withColumn("label", F.lit(0)))
    ).first()
    assert (best.threshold, best.profitable, best.fp) == (0, False, 6)


def test_score_of_exactly_one_half_is_classified_as_negative(cases):
    metrics = with_binary_metrics(count_binary_outcomes(cases)).first()
    assert tuple(metrics) == pytest.approx((3, 0, 1, 2, 5 / 6, 1, 2 / 3, 0.8))


def test_tied_scores_share_one_roc_point_and_count_half_toward_auc(cases):
    cumulative_counts_df = compute_cumulative_score_counts(cases)
    points = (
        compute_roc_points(cumulative_counts_df)
        .orderBy("point_number")
        .select("tp", "fp")
        .collect()
    )
    assert list(map(tuple, points)) == [(0, 0), (1, 0), (2, 0), (2, 1), (3, 2), (3, 3)]
    assert compute_auc(cumulative_counts_df).first().auc == pytest.approx(5 / 6)
