"""Repartitioning helpers that scale the number of shuffle partitions with input size.

Adaptive Query Execution (AQE) coalesces partitions based on their compressed size. A task that
sorts, joins, deduplicates and aggregates needs dozens of times that much memory, so these stages
set an explicit partition count, which AQE does not coalesce.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spyhop.sources.files import resolve_hadoop_path

# Spark config key and default for the target on-disk input size per task, in bytes.
TASK_BYTES_SETTING = "spark.spyhop.taskBytes"
TASK_BYTES = 8 * 2**20

# Inputs that need at most this many tasks use Spark's default partitioning.
_SMALL_TASK_COUNT = 12


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate a task count from source file sizes. Return None for small or streaming inputs.

    No data is scanned. The result is ``spark.sql.shuffle.partitions``, doubled as many times as
    needed, so stages with similar input sizes get the same count and can reuse a shuffle.
    """
    if any(df.isStreaming for df in dfs):
        return None
    conf = dfs[0].sparkSession.conf
    task_bytes = int(conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    required_tasks = _estimate_input_bytes(dfs) / task_bytes
    if required_tasks <= _SMALL_TASK_COUNT:
        return None
    num_tasks = int(conf.get("spark.sql.shuffle.partitions"))
    while num_tasks < required_tasks:
        num_tasks *= 2
    return num_tasks


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``key``, which must not be skewed.

    ``num_partitions`` comes from :func:`estimate_task_count`. If None, ``df`` is returned as is.
    """
    return df if num_partitions is None else df.repartition(num_partitions, key)


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Left-join ``df`` to ``summary_df``, which has one row per ``key``.

    Both sides are repartitioned to ``num_partitions`` (see :func:`estimate_task_count`). Otherwise
    Spark would reuse the partitioning of the summary's ``groupBy``, which has the session's default
    partition count, and override the count requested for ``df``.
    """
    return repartition_by_key(df, key, num_partitions).join(
        repartition_by_key(summary_df, key, num_partitions), key, "left"
    )


def _estimate_input_bytes(dfs: Sequence[DataFrame]) -> int:
    """Estimate the total size of the distinct tables and checkpoints that ``dfs`` read."""
    sources = {}
    for df in dfs:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        sources |= {
            leaf.semanticHash(): leaf
            for leaf in map(leaves.apply, range(leaves.size()))
        }
    return sum(
        _estimate_source_bytes(dfs[0].sparkSession, source)
        for source in sources.values()
    )


def _estimate_source_bytes(spark: SparkSession, source: JavaObject) -> int:
    if source.nodeName() == "LogicalRDD":
        # Use the size on disk: Spark's estimate comes from the original plan and joins inflate it.
        checkpoint_dir = source.rdd().getCheckpointFile()
        if checkpoint_dir.isEmpty():
            return 0
        fs, path = resolve_hadoop_path(spark, checkpoint_dir.get())
        return fs.getContentSummary(path).getLength()
    if source.nodeName() != "LogicalRelation":
        return 0
    size_bytes = source.relation().sizeInBytes()
    return size_bytes if size_bytes < source.conf().defaultSizeInBytes() else 0
