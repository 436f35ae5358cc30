"""Tests that joins between users and their aggregates keep task sizes bounded under data skew."""

import pytest

from spyhop.entities.labels import build_labels_to_date
from spyhop.entities.population import Population
from spyhop.entities.profiles import compute_activity_by_window_length
from spyhop.entities.users import DETAILS, build_user_table
from spyhop.operators.layout import estimate_task_count
from spyhop.scratch import ScratchSpace, materialize
from spyhop.session import session_settings
from tests.helpers import assert_same_rows
from tests.test_layout import TINY_TASK_CONF

USER_ROW_COUNT_EXPR = (
    "CASE WHEN user_id = 0 THEN 2004L WHEN user_id < 1000 THEN 4L ELSE 0L END"
)


@pytest.fixture
def population(spark, as_if_large):
    detail_exprs = [f"1 {name}" for name in DETAILS]
    users_df = spark.range(1_200).selectExpr(
        "id user_id", "timestamp_ntz'2017-01-01' signup_ts"
    )
    with session_settings(spark, TINY_TASK_CONF):
        yield Population.of(users_df.selectExpr("*", *detail_exprs))


@pytest.fixture(scope="module")
def activity(spark):
    skewed_df = spark.range(6_000, numPartitions=1).selectExpr(
        "if(id < 4000, id DIV 4, 0) user_id",
        "xxhash64(id) trade_id",
        "timestamp_ntz'2017-01-09' ts",
        "CAST(3 AS decimal(14,2)) amount",
        "CAST(1 AS decimal(14,2)) fee",
    )
    return ScratchSpace(spark, "activity").store(skewed_df)


def assert_balanced_and_equal(actual_df, activity_df, expected_df):
    actual_df = materialize(actual_df)
    assert actual_df.rdd.getNumPartitions() == estimate_task_count(activity_df) > 8
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_activity_by_window_length_join_is_partitioned_by_input_size(
    population, activity
):
    user_windows_df = population.users.selectExpr(
        "user_id", "explode(array(1, 2)) window_weeks"
    )
    expected_df = user_windows_df.selectExpr(
        "*", f"if(window_weeks = 2, {USER_ROW_COUNT_EXPR}, 0) trade_count"
    )
    assert_balanced_and_equal(
        compute_activity_by_window_length(population, activity, 2),
        activity,
        expected_df,
    )


def test_user_table_join_is_partitioned_by_input_size(population, activity):
    deposits_df = activity.selectExpr(
        "*", "trade_id deposit_id", "'settled' pay_status", "'card' pay_method"
    )
    events_df = activity.selectExpr("*", "'tutorial_done' event_type")
    expected_df = population.users.selectExpr(
        "user_id",
        "CAST(if(user_id < 1000, 3, NULL) AS decimal(14,2)) initial_deposit",
        "user_id < 1000 reached_tutorial_done",
    )
    assert_balanced_and_equal(
        build_user_table(population, deposits_df, events_df), activity, expected_df
    )


def test_label_join_is_partitioned_by_input_size(population, activity):
    expected_df = population.users.selectExpr(
        "user_id", f"double({USER_ROW_COUNT_EXPR}) reg_label"
    )
    assert_balanced_and_equal(
        build_labels_to_date(population, activity), activity, expected_df
    )
