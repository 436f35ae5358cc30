"""Test correctness and partition balance when one hot key accounts for a third of all rows."""

import re

import pytest
from pyspark.sql import functions as F

from spyhop.operators.skew import (
    aggregate_children,
    broadcast_if_small,
    find_hot_keys,
    join_parents,
    left_join_parents,
)
from spyhop.session import session_settings
from tests.helpers import assert_same_rows, largest_partition_share, get_physical_plan

ROW_COUNT = 300_000
HOT_KEY = 7


@pytest.fixture(autouse=True)
def visible_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def parents(spark):
    return spark.range(4000).selectExpr("id AS key", "id % 10 AS detail")


def children(spark, hot_key=HOT_KEY, hot_id="id"):
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key",
        f"if(id % 3 = 0, {hot_id}, id) AS child",
    )


def test_find_hot_keys_returns_only_skewed_non_null_keys(spark):
    assert find_hot_keys(children(spark), "key") == [HOT_KEY]
    assert find_hot_keys(children(spark, hot_key="NULL"), "key") == []
    assert find_hot_keys(children(spark).limit(0), "key") == []


def test_join_distributes_hot_key_rows_across_partitions(spark, parents):
    joined_df = join_parents(children(spark), parents, "key", distinct_on=["child"])
    baseline_df = children(spark).join(parents, "key")
    assert largest_partition_share(baseline_df) > 1 / 3
    assert largest_partition_share(joined_df) < 0.1
    assert_same_rows(joined_df.select(baseline_df.columns), baseline_df)


def test_join_deduplicates_rows_before_shuffle(spark, parents):
    duplicates_df = children(spark, hot_id="-1")
    joined_df = join_parents(
        duplicates_df, parents, "key", keep=F.col("detail") > 2, distinct_on=["child"]
    )
    baseline_df = duplicates_df.join(parents, "key").filter("detail > 2").distinct()
    assert_same_rows(joined_df.select(baseline_df.columns), baseline_df)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_join_dedup_and_aggregation_share_one_shuffle_per_side_without_skew(
    spark, parents
):
    uniform_df = children(spark, hot_key="id % 4999")
    totals_df = (
        join_parents(uniform_df, parents, "key", distinct_on=["child"])
        .groupBy("key")
        .count()
    )
    assert get_physical_plan(totals_df).count(") Exchange") == 2


def test_hot_key_adds_no_shuffle_for_non_hot_rows(spark, parents):
    aggregates = [
        F.sum("child").alias("total"),
        F.expr("count(DISTINCT child % 7) AS kinds"),
    ]
    joined_df = join_parents(children(spark), parents, "key", distinct_on=["child"])
    totals_df = aggregate_children(joined_df, "key", aggregates)
    non_hot_plan, _ = re.split(
        r"\n {3}\+- ", get_physical_plan(totals_df).split("\n\n")[0]
    )
    assert "SortMergeJoin" in non_hot_plan and non_hot_plan.count("Exchange") == 2
    assert_same_rows(
        totals_df, children(spark).join(parents, "key").groupBy("key").agg(*aggregates)
    )


@pytest.mark.parametrize("hot_key", [HOT_KEY, "NULL"])
def test_left_join_preserves_all_rows_and_balances_partitions(spark, parents, hot_key):
    child_df = children(spark, hot_key)
    joined_df = left_join_parents(
        child_df, parents, "key", find_hot_keys(child_df, "key", with_null=True)
    )
    assert (
        largest_partition_share(joined_df.filter("detail IS NULL OR detail >= 0")) < 0.1
    )
    assert_same_rows(joined_df, child_df.join(parents, "key", "left"))


def test_broadcast_if_small_respects_size_limit(spark, parents):
    oversized_df = parents.withColumn("text", F.repeat(F.lit("x"), 1000))

    def is_broadcast(df):
        joined_df = children(spark).join(broadcast_if_small(df, max_bytes=10**6), "key")
        return "BroadcastHashJoin" in get_physical_plan(joined_df)

    assert is_broadcast(parents)
    assert not is_broadcast(oversized_df)
