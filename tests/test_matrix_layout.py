"""Test that feature matrix joins use partitions of bounded size."""

from spyhop.features.definitions import select_features
from spyhop.features.matrix import feature_matrix
from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.features.synthesis import synthesize_features
from spyhop.operators.layout import estimate_task_count
from spyhop.scratch import materialize
from spyhop.session import session_settings
from tests.helpers import assert_same_rows
from tests.test_layout import TINY_TASK_CONF, store_child_table


def test_aggregate_join_partition_count_matches_child_table_estimate(
    spark, as_if_large
):
    parent_df = spark.range(2_500).toDF("key")
    child_df = store_child_table(spark, 8_000)
    entities = EntitySet(
        [Entity("parents", parent_df, ("key",)), Entity("children", child_df)],
        [Link("parents", "children", "key", role="parent")],
    )
    features = select_features(
        synthesize_features(entities, "parents"), ["children_count"]
    )
    with session_settings(spark, TINY_TASK_CONF):
        matrix_df = materialize(feature_matrix(entities, "parents", features))
        assert matrix_df.rdd.getNumPartitions() == estimate_task_count(child_df) > 8
    assert_same_rows(
        matrix_df, parent_df.selectExpr("key", "if(key < 2000, 4L, 0L) children_count")
    )
