"""Joins, deduplication and writes for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spyhop.functions.quoting import identifier
from spyhop.operators.layout import repartition_by_key, estimate_task_count

# Spark config key and default for the row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.spyhop.hotKeyRows"
HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 16 * 2**20

_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str, with_null: bool = False) -> list:
    """Return the ``key`` values with roughly ``HOT_KEY_ROWS`` rows or more, based on a sample.

    The result only selects between two exact strategies, so missing a hot key affects performance
    but not correctness. At most ``MAX_HOT_KEYS`` are returned; any key past that limit holds less
    than ``1 / MAX_HOT_KEYS`` of the table. Null counts as a key only if ``with_null`` is set, as
    needed for left joins. Streaming DataFrames cannot be sampled and return an empty list.
    """
    if df.isStreaming:
        return []
    hot_keys_df = sample_hot_keys(df.select(F.col(key).alias("key")), "key")
    if not with_null:
        hot_keys_df = hot_keys_df.dropna(subset="key")
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def sample_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all hot values of ``key``, with no limit, and their row ``count`` in the sample."""
    min_rows = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return counts_df.filter(F.col("count") >= min_rows * fraction)


def join_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    *,
    keep: Column | None = None,
    distinct_on: Sequence[str] = (),
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Inner-join ``child_df`` to ``parent_df``, which must be unique on ``key``.

    If given, ``keep`` filters the joined rows and ``distinct_on`` deduplicates them within each key.

    Non-hot rows are shuffled once, by ``key``. The join, the deduplication and a subsequent
    :func:`aggregate_children` all reuse that partitioning, which scales by adding partitions rather
    than enlarging them. Hot keys use a broadcast join, with one parent row per key, so their child
    rows are never shuffled to a single partition. If there are hot keys, their rows are flagged in
    the column named by :func:`hot_flag_column_name`.
    """
    non_null_hot_keys = _drop_null_keys(
        find_hot_keys(child_df, key) if hot_keys is None else hot_keys
    )
    is_hot = F.col(key).isin(non_null_hot_keys)
    num_partitions = estimate_task_count(child_df, parent_df)
    non_hot_df = (child_df.filter(~is_hot) if non_null_hot_keys else child_df).join(
        repartition_by_key(parent_df, key, num_partitions), key
    )
    if keep is not None:
        non_hot_df = non_hot_df.filter(keep)
    if distinct_on:
        partitioned_df = (
            repartition_by_key(non_hot_df, key, num_partitions)
            if num_partitions
            else non_hot_df.repartition(key)
        )
        non_hot_df = partitioned_df.dropDuplicates([key, *distinct_on])
    if not non_null_hot_keys:
        return non_hot_df
    hot_df = broadcast_join_parents(
        child_df.filter(is_hot),
        parent_df.filter(is_hot),
        key,
        keep=keep,
        distinct_on=distinct_on,
    )
    flag_col = hot_flag_column_name(key)
    return non_hot_df.withColumn(flag_col, F.lit(False)).unionByName(
        hot_df.withColumn(flag_col, F.lit(True))
    )


def hot_flag_column_name(key: str) -> str:
    """Return the name of the column that flags hot-key rows.

    Drop this column before re-keying rows or combining the results of different joins.
    """
    return f"_hot_{key}"


def aggregate_children(
    df: DataFrame,
    key: str,
    agg_exprs: Sequence[Column],
    also_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate the output of :func:`join_parents` by ``key`` and ``also_by``.

    A union loses partitioning information, which would force another full shuffle. To avoid that,
    hot and non-hot rows, whose keys are disjoint, are aggregated separately.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(key, *also_by).agg(*agg_exprs)

    if hot_flag_column_name(key) not in df.columns:
        return aggregate(df)
    is_hot = F.col(hot_flag_column_name(key))
    return aggregate(df.filter(~is_hot)).unionByName(aggregate(df.filter(is_hot)))


def broadcast_join_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    *,
    keep: Column | None = None,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Join like :func:`join_parents`, but broadcast ``parent_df``, which must be of bounded size.

    Duplicates are dropped map-side before the shuffle, and the shuffle key includes ``distinct_on``,
    so neither a hot key nor a heavily duplicated row overloads a task.
    """
    joined_df = child_df.join(F.broadcast(parent_df), key)
    if keep is not None:
        joined_df = joined_df.filter(keep)
    return joined_df.dropDuplicates([key, *distinct_on]) if distinct_on else joined_df


def left_join_parents(
    child_df: DataFrame, parent_df: DataFrame, key: str, hot_keys: Sequence = ()
) -> DataFrame:
    """Left-join ``child_df`` to ``parent_df``, using a broadcast join for ``hot_keys``.

    Rows with a null join key also go through the broadcast join, as they would skew a shuffle too.
    """
    if not hot_keys:
        return child_df.join(parent_df, key, "left")
    is_hot = F.col(key).isin(_drop_null_keys(hot_keys))
    is_hot_or_null = is_hot | F.isnull(key)
    non_hot_df = child_df.filter(~is_hot_or_null).join(parent_df, key, "left")
    hot_df = child_df.filter(is_hot_or_null).join(
        F.broadcast(parent_df.filter(is_hot)), key, "left"
    )
    return non_hot_df.unionByName(hot_df)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``max_bytes``.

    Spark cannot know the size of a derived table up front, and would shuffle the other side of the
    join before finding it small. Estimating the size scans ``df``, so materialize it first if it is
    expensive to compute.
    """
    variable_bytes_expr = " + ".join(
        f"coalesce(octet_length(CAST({identifier(name)} AS STRING)), 0L)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    row_bytes_expr = f"{8 * (len(df.columns) + 1)}L + {variable_bytes_expr or 0}"
    size_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df


def partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_col`` that produces few files per partition.

    Rows are shuffled by ``partition_col`` so that not every task writes to every directory. The
    rebalance hint lets AQE split a skewed partition across as many tasks as needed.
    """
    return df.hint("rebalance", partition_col).write.partitionBy(partition_col)


def _drop_null_keys(keys: Sequence) -> list:
    return [key for key in keys if key is not None]
