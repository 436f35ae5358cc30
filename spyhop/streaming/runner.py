"""Shared helpers for starting streaming queries and committing micro-batches exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spyhop.sources.store import StoredTable, TableStore

# Default to RocksDB to keep streaming state off the JVM heap. Session settings take precedence.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class Changes:
    """The changes to commit for one batch; see :meth:`spyhop.sources.store.TableStore.commit`."""

    add: Mapping[StoredTable, DataFrame] = field(default_factory=dict)
    replace: Mapping[StoredTable, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "10 minutes"), or availableNow if None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STREAM_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STREAM_SETTINGS[key])
        try:
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{folder}/checkpoint"
            )
        finally:
            # The query copies the session config on start, so the defaults are safe to unset.
            for key in unset_keys:
                spark.conf.unset(key)


def commit_batches(
    stream_df: DataFrame,
    folder: str,
    build_changes: Callable[[DataFrame, TableStore], Changes],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch to the store in ``folder`` exactly once.

    Spark replays a batch if the job stopped before checkpointing it as complete. The batch ID is
    committed with the rows, so already committed batches can be detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, folder)
        if batch_id <= store.notes.get("batch", -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = build_changes(batch_df, store)
        store.commit(changes.add, changes.replace, {**changes.notes, "batch": batch_id})

    return stream_df.writeStream.foreachBatch(commit_batch)
