"""Exact quantiles and modes for groups too large for a single task.

Spark's ``percentile``, ``median`` and ``mode`` collect every distinct value of a group into one
aggregation buffer. These operators pre-aggregate to value counts and never shuffle a whole group to
one task. They all read the ``value`` column and ignore nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.operators.running import running_totals


def exact_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return a ``quantiles`` array per group, interpolated linearly at ``probability * (n - 1)``."""
    counts_df = _count_values(
        values.withColumn("value", F.col("value").cast("double")), by
    )
    cumulative_df = running_totals(counts_df, by, F.col("value"), ["count"])

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_count") > position, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("total_count") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_df.groupBy(*by).agg(
        F.array(*map(interpolate_quantile, probabilities)).alias("quantiles")
    )


def exact_median(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the median ``value`` per group, averaging the middle two for an even count."""
    return exact_quantiles(values, by, [0.5]).select(
        *by, F.col("quantiles")[0].alias("value")
    )


def exact_mode(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the most frequent ``value`` per group, breaking ties by the lowest value."""
    sort_key = F.struct(-F.col("count"), "value")
    return (
        _count_values(values, by)
        .groupBy(*by)
        .agg(F.min(sort_key)["value"].alias("value"))
    )


def _count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.filter(F.col("value").isNotNull()).groupBy(*by, "value").count()
