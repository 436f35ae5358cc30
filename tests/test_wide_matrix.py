"""Tests that wide feature sets are packed into few columns for joins and unpacked unchanged."""

import re

from spyhop.features.definitions import get_feature_names
from spyhop.features.matrix import feature_matrix
from spyhop.features.primitives import MAX, SUM
from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.features.synthesis import synthesize_features
from tests.helpers import assert_same_rows, get_physical_plan


def test_joins_stay_narrow_with_many_aggregate_and_parent_features(spark):
    shops_df = spark.range(1).selectExpr(
        "id shop", *[f"id + {n} y{n}" for n in range(110)]
    )
    buyers_df = spark.range(3).selectExpr("id buyer", "id % 2 shop")
    sales_df = spark.range(4).selectExpr(
        "id DIV 2 buyer", *[f"id + {n} x{n}" for n in range(55)]
    )
    entities = EntitySet(
        [
            Entity("shops", shops_df, ("shop",)),
            Entity("buyers", buyers_df, ("buyer",)),
            Entity("sales", sales_df),
        ],
        [
            Link("shops", "buyers", "shop", "shop"),
            Link("buyers", "sales", "buyer", "buyer"),
        ],
    )
    features = synthesize_features(entities, "buyers", [], [SUM, MAX], max_depth=1)
    matrix_df = feature_matrix(entities, "buyers", features)

    input_column_counts = re.findall(
        r"\) Project.*\nOutput .*\nInput \[(\d+)\]", get_physical_plan(matrix_df)
    )
    assert int(input_column_counts[-1]) < 10
    assert matrix_df.columns == ["buyer", *get_feature_names(features)]
    expected_df = buyers_df.selectExpr(
        "buyer",
        *[
            f"if(buyer < 2, 4D * buyer + {2 * n + 1}, 0) sales_sum_x{n}"
            for n in range(55)
        ],
        *[
            f"if(buyer < 2, 2D * buyer + {n + 1}, NULL) sales_max_x{n}"
            for n in range(55)
        ],
        *[f"if(shop = 0, {n}L, NULL) shop_y{n}" for n in range(110)],
    )
    assert_same_rows(matrix_df, expected_df)
