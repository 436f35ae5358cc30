"""Feature distributions: quartiles, quartile binning and drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.functions.numbers import deviation
from spyhop.operators.order_statistics import exact_quantiles
from spyhop.operators.reshape import unpivot_features

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000


def compute_quartile_bins(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Bin each feature by its distinct exact quartiles and summarize every non-empty bin.

    Bins are right-closed, (``bin_low``, ``bin_high``], with null for an unbounded end.
    The matrix is read twice, so materialize it first.
    """
    values = unpivot_features(matrix, features)
    value, bin_index = F.col("value"), F.col("bin")
    bins = (
        _with_bins(values, cut_from=values)
        .groupBy("feature", "bin")
        .agg(
            F.max(F.get("edges", bin_index - 1)).alias("bin_low"),
            F.max(F.get("edges", bin_index)).alias("bin_high"),
            F.count("*").alias("user_count"),
            F.avg(value).alias("bin_mean"),
            deviation(value).alias("bin_std"),
            F.min(value).alias("bin_min"),
            F.max(value).alias("bin_max"),
        )
    )
    total_users = F.sum("user_count").over(Window.partitionBy("feature"))
    return bins.withColumn("frequency", F.col("user_count") / total_users)


def compute_approx_quartiles(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate an ``edge`` per feature and ``quartile`` in one pass, with ~0.01% rank error."""
    edges = F.percentile_approx("value", list(QUARTILES), SKETCH_ACCURACY)
    return (
        unpivot_features(matrix, features)
        .groupBy("feature")
        .agg(F.count("*").alias("user_count"), edges.alias("edges"))
        .selectExpr("feature", "user_count", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS quartile", "user_count", "edge")
    )


def compute_population_drift(
    train_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure feature drift from ``train_df`` for each ``cohort_start`` in ``current_df``.

    ``distance`` is the total variation distance between the cohort and training distributions
    over the training quartile bins: 0 for no drift, 1 for no overlap.
    """
    train_values = unpivot_features(train_df, features)
    values = train_values.unionByName(
        unpivot_features(current_df, features, ["cohort_start"]),
        allowMissingColumns=True,
    )
    bin_fractions = [
        F.avg((F.col("bin") == bin_index).cast("int"))
        for bin_index in range(len(QUARTILES) + 1)
    ]
    distributions = (
        _with_bins(values, cut_from=train_values)
        .groupBy("cohort_start", "feature")
        .agg(
            F.count("*").alias("user_count"),
            F.avg("value").alias("cohort_mean"),
            F.array(*bin_fractions).alias("shares"),
        )
    )
    is_training = F.col("cohort_start").isNull()
    baseline = F.max(F.when(is_training, F.struct("cohort_mean", "shares")))
    abs_diffs = [
        F.abs(F.col("shares")[n] - F.col("baseline.shares")[n])
        for n in range(len(bin_fractions))
    ]
    return (
        distributions.withColumn(
            "baseline", baseline.over(Window.partitionBy("feature"))
        )
        .filter(~is_training)
        .select(
            "cohort_start",
            "feature",
            "user_count",
            F.col("baseline.cohort_mean").alias("train_mean"),
            "cohort_mean",
            (sum(abs_diffs) / 2).alias("distance"),
        )
    )


def _with_bins(values: DataFrame, cut_from: DataFrame) -> DataFrame:
    """Add the quartile ``edges`` of ``cut_from`` and ``bin``, the number of edges below a value."""
    edges = exact_quantiles(cut_from, ["feature"], QUARTILES).select(
        "feature", F.array_distinct("quantiles").alias("edges")
    )
    bin_index_sql = " + ".join(
        f"if(get(edges, {n}) < value, 1, 0)" for n in range(len(QUARTILES))
    )
    # The edges table has one row per feature, so it is small enough to broadcast.
    return values.join(F.broadcast(edges), "feature").withColumn(
        "bin", F.expr(bin_index_sql)
    )
