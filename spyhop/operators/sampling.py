"""Seeded samples, splits and folds that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED, random_bits, uniform
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import materialize

TEST_FRACTION = 0.3
NUM_FOLDS = 5

_BUCKET_BITS = 12


def assign_split(
    key: str, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return ``'test'`` with probability ``test_fraction``, otherwise ``'train'``."""
    return F.when(uniform(seed, "split", key) < test_fraction, "test").otherwise(
        "train"
    )


def draw(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    *,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    purpose: str = "draw",
) -> DataFrame:
    """Randomly sample up to ``size`` rows per group, or all rows if None. ``key`` must be unique.

    Adds ``draw_number``, a consecutive random rank starting at 1, and ``group_rows``, the group's
    row count before sampling.

    Rows are ordered by a hash of their key, whose leading bits select one of 4,096 buckets. Bucket
    counts give each bucket's offset within its group, so rows only need ranking within a bucket,
    and buckets that start beyond ``size`` are neither ranked nor shuffled.
    """
    key_hash = random_bits(seed, purpose, key)
    bucket = F.struct(
        F.struct(F.lit(0), *by).alias("group"),
        F.shiftright(key_hash, 64 - _BUCKET_BITS).alias("number"),
    )
    bucketed_df = df.withColumn("_bucket", bucket)

    group_window = Window.partitionBy("_bucket.group")
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (
                F.sum("count").over(group_window.orderBy("_bucket.number"))
                - F.col("count")
            ).alias("_start"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    if size is not None:
        offsets_df = broadcast_if_small(
            materialize(offsets_df.filter(F.col("_start") < size))
        )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(key_hash, key)
    )
    ranked_df = bucketed_df.join(offsets_df, "_bucket").select(
        *df.columns,
        (F.col("_start") + rank_in_bucket).alias("draw_number"),
        "group_rows",
    )
    return ranked_df if size is None else ranked_df.filter(F.col("draw_number") <= size)


def assign_folds(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each stratum, fold sizes differ by at most one."""
    ranked_df = draw(df, key, strata, seed=seed, purpose="folds")
    fold = (F.col("draw_number") - 1) % num_folds + 1
    return ranked_df.select(*df.columns, fold.cast("int").alias("fold"))
