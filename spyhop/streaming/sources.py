"""Streaming sources that read raw rows from a landing folder or replay a stored table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spyhop.functions.times import to_timestamp_literal
from spyhop.scratch import new_scratch_path

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    source_df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay a table through a streaming job in up to ``num_batches`` ranges of ``arrival_col``.

    Each range is written to a landing folder in turn, without a shuffle. ``start_query`` is then
    called on that folder's stream; the query resumes from its checkpoint and must terminate once
    it has caught up. Rows with a null arrival time go in the first batch.
    """
    spark = source_df.sparkSession
    arrival_ts = F.col(arrival_col)
    folder = new_scratch_path(spark, "replay")
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    (quantiles,) = source_df.agg(
        F.percentile_approx(arrival_ts, probabilities, 1000).cast("array<string>")
    ).first()
    boundaries = [
        to_timestamp_literal(quantile) for quantile in dict.fromkeys(quantiles or [])
    ][:-1]
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = source_df if lower is None else source_df.filter(arrival_ts > lower)
        batch_df = (
            batch_df
            if upper is None
            else batch_df.filter((arrival_ts <= upper) | arrival_ts.isNull())
        )
        batch_df.write.parquet(folder, mode="append")
        start_query(
            read_landing_stream(spark, folder, source_df.schema)
        ).awaitTermination()
