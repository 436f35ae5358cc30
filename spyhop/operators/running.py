"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.scratch import materialize


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_X`` and ``total_X`` for each column X in ``value_cols``, which must be non-null.

    ``running_X`` is the cumulative sum of X within the group, ordered by ``order_by`` and including
    the current row and any ties. ``total_X`` is the sum over the whole group.

    A window partitioned by ``by`` would sort each group in a single task. Instead, rows are evenly
    range-partitioned, each partition is summed independently, and only one subtotal per group and
    partition is needed to combine them. Range boundaries are sampled, so the partitioned data is
    materialized to keep both reads of it consistent.
    """
    partitioned_df = df.repartitionByRange(*by, order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not by:
        partitioned_df = partitioned_df.withColumn("_one_group", F.lit(True))
        by = ["_one_group"]
    partitioned_df = materialize(partitioned_df)
    # Use a struct as a null-safe join key: unlike plain columns, its null fields compare equal.
    join_key = F.struct(*by, "_slice").alias("_piece")

    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    group_window = Window.partitionBy(*by)
    offsets_df = subtotals_df.select(
        join_key,
        *[
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"_before_{name}"
            )
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols],
    )

    running_window = Window.partitionBy("_piece").orderBy(order_by)
    return (
        partitioned_df.select(*df.columns, join_key)
        .join(offsets_df, "_piece")
        .select(
            *df.columns,
            *[
                (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                    f"running_{name}"
                )
                for name in value_cols
            ],
            *[f"total_{name}" for name in value_cols],
        )
    )


def running_total_by_key(
    df: DataFrame, key: str, order_by: Column, value_col: str, hot_keys: Sequence
) -> DataFrame:
    """Add ``running_<value_col>``, the cumulative sum per ``key``, which must be non-null.

    Most keys are expected to have few rows and use a regular window. Only ``hot_keys`` are
    range-partitioned.
    """
    running_sum = (
        F.sum(value_col)
        .over(Window.partitionBy(key).orderBy(order_by))
        .alias(f"running_{value_col}")
    )
    if not hot_keys:
        return df.select("*", running_sum)
    is_hot = F.col(key).isin(list(hot_keys))
    hot_df = running_totals(df.filter(is_hot), [key], order_by, [value_col]).drop(
        f"total_{value_col}"
    )
    return df.filter(~is_hot).select("*", running_sum).unionByName(hot_df)
