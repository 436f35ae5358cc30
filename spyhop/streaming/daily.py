"""Incrementally update the daily transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spyhop.entities.population import Population
from spyhop.plans.merging import merge_trades
from spyhop.sources.store import TableStore
from spyhop.streaming.runner import start


def maintain_daily_transactions(
    trades: DataFrame, population: Population, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge a possibly out-of-order trade stream into :data:`spyhop.plans.merging.DAILY`.

    Late trades must never be dropped, so no watermark could evict streaming deduplication state.
    The merge tracks processed trade IDs in a table instead, which also makes it idempotent when
    Spark replays a micro-batch.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_trades(
            TableStore(batch_df.sparkSession, folder),
            population,
            batch_df,
            load=batch_id,
        )

    return start(
        trades.sparkSession, trades.writeStream.foreachBatch(merge_batch), folder, every
    )
