"""Test running totals, order statistics and random sampling against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spyhop.functions.chance import bootstrap_count, random_bits
from spyhop.operators.order_statistics import exact_median, exact_mode, exact_quantiles
from spyhop.operators.reshape import extremes, create_literal_df
from spyhop.operators.running import running_totals
from spyhop.operators.sampling import assign_folds, draw, assign_split
from spyhop.session import session_settings
from tests.helpers import assert_same_rows, largest_partition_share, to_pandas


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half of its rows in group 0 and one null group key."""
    return spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 7 + 1, 3)) AS team",
        "id * 7919 % 101 - 50 AS value",
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_running_totals_match_window_function(lopsided, by):
    window = Window.partitionBy(*by)
    expected = lopsided.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("id"))).alias("running_value"),
        F.sum("value").over(window).alias("total_value"),
    )
    assert_same_rows(running_totals(lopsided, by, F.desc("id"), ["value"]), expected)


def test_running_totals_distribute_single_group_across_partitions(spark, lopsided):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        totals_df = running_totals(lopsided, [], F.col("id"), ["value"])
        assert largest_partition_share(totals_df.where("running_value > -1e9")) < 0.2


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0.0, -0.0, 0.1, 5.0]) | st.floats(-1e9, 1e9), min_size=1)
)
def test_quantile_interpolation_matches_numpy(spark, values):
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = create_literal_df(
        spark, [(1, value) for value in [None, *values]], "team int, value double"
    )
    actual = exact_quantiles(df, ["team"], probabilities).first().quantiles
    assert actual == pytest.approx(np.quantile(values, probabilities), abs=1e-6)


def test_median_and_mode_match_spark_builtins(lopsided):
    for exact_fn, builtin_agg in (
        (exact_median, F.median("value")),
        (exact_mode, F.mode("value", True)),
    ):
        expected = lopsided.groupBy("team").agg(builtin_agg.alias("value"))
        assert_same_rows(exact_fn(lopsided, ["team"]), expected)


@pytest.mark.parametrize("size", [1, 2000, None])
def test_sample_matches_full_window_ranking(lopsided, size):
    window = Window.partitionBy("team")
    expected = lopsided.select(
        "*",
        F.count("*")
        .over(window.orderBy(random_bits(0, "draw", "id")))
        .alias("draw_number"),
        F.count("*").over(window).alias("group_rows"),
    ).where(F.col("draw_number") <= (size or 20_000))
    assert_same_rows(draw(lopsided.repartition(3), "id", ["team"], size=size), expected)


def test_sample_is_unbiased_and_varies_with_seed(lopsided):
    first_ids, second_ids = (
        to_pandas(draw(lopsided, "id", [], size=2000, seed=n)).id for n in (1, 2)
    )
    assert first_ids.mean() == pytest.approx(10_000, abs=500)
    assert len(set(first_ids) & set(second_ids)) == pytest.approx(200, abs=60)


def test_sampling_preserves_train_test_split_ratio(lopsided):
    sample_pdf = to_pandas(
        draw(lopsided, "id", [], size=3000).withColumn("subset", assign_split("id"))
    )
    assert (sample_pdf.subset == "test").mean() == pytest.approx(0.3, abs=0.03)


def test_folds_are_balanced_within_each_stratum(lopsided):
    folds_pdf = to_pandas(assign_folds(lopsided, "id", ["team"]))
    sizes = folds_pdf.groupby(["team", "fold"], dropna=False).size().unstack()
    assert list(sizes.columns) == [1, 2, 3, 4, 5]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert sorted(folds_pdf.id) == list(range(20_000))


def test_bootstrap_counts_are_poisson_and_independent_across_bags(lopsided):
    counts = to_pandas(
        lopsided.select([bootstrap_count(0, bag, "id").alias(bag) for bag in "ab"])
    )
    assert counts.a.mean() == pytest.approx(1, abs=0.03)
    assert counts.a.var() == pytest.approx(1, abs=0.05)
    assert (counts.a == 0).mean() == pytest.approx(np.exp(-1), abs=0.02)
    assert counts.a.corr(counts.b) == pytest.approx(0, abs=0.03)


def test_extremes_returns_all_rows_on_both_sides_for_small_input(spark):
    df = create_literal_df(spark, [(3, 1.0), (1, 1.0), (2, -4.0)], "id int, x double")
    ranked_rows = extremes(df, "x", "id").orderBy("side", "place").collect()
    assert [(row.side, row.id) for row in ranked_rows] == [
        *[("high", key) for key in (1, 3, 2)],
        *[("low", key) for key in (2, 1, 3)],
    ]
