"""Test that task count scales with input size, keeping task size bounded and results unchanged."""

import pytest
from pyspark.sql import functions as F

from spyhop.operators.layout import TASK_BYTES_SETTING, estimate_task_count
from spyhop.operators.skew import join_parents
from spyhop.queries import all_queries
from spyhop.scratch import ScratchSpace, materialize
from spyhop.session import session_settings
from tests.helpers import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    run_reference_sql,
)

TINY_TASK_CONF = {TASK_BYTES_SETTING: "2048"}


def store_child_table(spark, row_count):
    child_df = spark.range(row_count, numPartitions=1)
    return ScratchSpace(spark, "layout").store(
        child_df.selectExpr("id DIV 4 key", "xxhash64(id) child")
    )


def test_join_scales_task_count_with_one_shuffle_per_side(spark, as_if_large):
    max_partition_sizes = []
    for row_count in (4_000, 16_000):
        child_df = store_child_table(spark, row_count)
        parent_df = spark.range(row_count).toDF("key")
        with session_settings(spark, TINY_TASK_CONF):
            joined_df = join_parents(child_df, parent_df, "key", distinct_on=["child"])
        assert (
            get_physical_plan(joined_df.groupBy("key").count()).count(") Exchange") == 2
        )
        assert_same_rows(joined_df, child_df)
        max_partition_sizes.append(row_count * largest_partition_share(joined_df))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_task_estimate_is_none_for_small_tables_and_streams(spark):
    child_df = store_child_table(spark, 4_000)
    assert estimate_task_count(child_df) is None
    with session_settings(spark, TINY_TASK_CONF):
        assert (
            estimate_task_count(child_df, spark.readStream.format("rate").load())
            is None
        )


def test_task_estimate_counts_each_table_once_and_uses_checkpoint_size(spark):
    child_df = store_child_table(spark, 4_000)
    joined_df = child_df.join(child_df.withColumnRenamed("child", "sibling"), "key")
    with session_settings(spark, TINY_TASK_CONF):
        assert estimate_task_count(joined_df, child_df) == estimate_task_count(child_df)
        assert estimate_task_count(materialize(joined_df)) > estimate_task_count(
            child_df
        )
        assert (
            estimate_task_count(materialize(joined_df.filter(F.col("key") == 0)))
            is None
        )


def assert_balanced_and_matches_sql(spark, query_name, data_dir):
    settings = {
        TASK_BYTES_SETTING: "4096",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result_df = materialize(all_queries()[query_name](spark, data_dir))
    assert largest_partition_share(result_df) < 0.2
    assert_same_rows(result_df, run_reference_sql(query_name, data_dir))
