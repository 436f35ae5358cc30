"""A Parquet table store with atomic multi-table commits for incremental jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.operators.reshape import conform_to_schema, create_literal_df, union_all
from spyhop.operators.skew import broadcast_if_small
from spyhop.sources.files import Journal

PARTS_PER_LEVEL = 8
DAYS_PER_FOLDER = 28


class _Part(TypedDict):
    path: str
    level: int


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a :class:`TableStore`.

    If ``key`` is set, rows are upserted and each commit must contain at most one row per key.

    If ``dated_by`` is set, the table is partitioned into four-week periods and sorted by that
    column, enabling partition pruning and data skipping. The column must be part of any key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None


class TableStore:
    """A snapshot of the tables under one folder, as of the last successful commit.

    A commit writes only new and changed rows to new folders, then records those folders in the
    journal. Partial writes from an interrupted job are never visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, f"{folder}/journal")
        self._state = self._journal.last() or {"parts": {}, "notes": {}}

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed along with the rows, such as the last processed batch ID."""
        return self._state["notes"]

    def read(self, table: StoredTable) -> DataFrame:
        return self._read(table, lambda df: df)

    def read_days(self, table: StoredTable, days: Sequence[int]) -> DataFrame:
        """Read the given epoch ``days`` of a date-partitioned table; see :func:`to_epoch_day`."""
        return self._read(table, lambda df: df.filter(_build_day_filter(table, days)))

    def lookup(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``. Materialize ``rows`` first.

        Filters on the batch's days and ID ranges are pushed down to the scan, where sorted parts
        allow data skipping. The keys are broadcast if the batch is small.
        """
        if not self._parts(table):
            return self.read(table)
        id_columns = [
            name
            for name, dtype in rows.dtypes
            if name in table.key and dtype == "bigint"
        ]
        days, *id_ranges = rows.agg(
            F.collect_set(to_epoch_day(table.dated_by) if table.dated_by else F.lit(0)),
            *[F.struct(F.min(name), F.max(name)) for name in id_columns],
        ).first()
        scan_filter = _build_day_filter(table, days) if table.dated_by else F.lit(True)
        for name, (min_id, max_id) in zip(id_columns, id_ranges):
            scan_filter &= F.col(name).between(min_id, max_id)
        keys_df = broadcast_if_small(rows.select(*table.key))
        return self._read(
            table,
            lambda df: df.filter(scan_filter).join(keys_df, list(table.key), "semi"),
        )

    def commit(
        self,
        add: Mapping[StoredTable, DataFrame] | None = None,
        replace: Mapping[StoredTable, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append or upsert to the ``add`` tables and overwrite those in ``replace``."""
        changes = [
            *[(table, rows, self._parts(table)) for table, rows in (add or {}).items()],
            *[(table, rows, []) for table, rows in (replace or {}).items()],
        ]
        updated_parts = map_concurrently(
            self._spark, lambda change: self._extend(*change), changes
        )
        parts = {
            table.name: parts for (table, _, _), parts in zip(changes, updated_parts)
        }
        state = {
            "parts": self._state["parts"] | parts,
            "notes": {**self.notes, **(notes or {})},
        }
        self._journal.append(state)
        self._state = state

    def _parts(self, table: StoredTable) -> list[_Part]:
        return self._state["parts"].get(table.name, [])

    def _read(
        self, table: StoredTable, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        parts = self._parts(table)
        versions_df = filter_fn(self._read_parts(table, parts)).drop("_period")
        return (
            self._newest(table, versions_df)
            if len(parts) > 1
            else versions_df.drop("_version")
        )

    def _extend(
        self, table: StoredTable, rows: DataFrame, parts: list[_Part]
    ) -> list[_Part]:
        """Write ``rows`` as a new part after ``parts`` and return the updated list of parts.

        Uses tiered compaction: when a level reaches ``PARTS_PER_LEVEL`` parts, they merge into one
        part at the next level. This limits part count and write amplification in long-running jobs.
        """
        retained_parts, level = parts, 0
        while (
            sum(part["level"] == level for part in retained_parts)
            == PARTS_PER_LEVEL - 1
        ):
            retained_parts, level = [
                part for part in retained_parts if part["level"] > level
            ], level + 1
        if level:
            to_compact_df = self._read_parts(table, parts[len(retained_parts) :]).drop(
                "_period"
            )
            rows = self._newest(
                table, to_compact_df.unionByName(self._stamp(table, rows))
            )
        path = f"{table.name}/{self._journal.length + 1:08d}-{uuid.uuid4().hex[:8]}"
        _sorted_writer(table, self._stamp(table, rows)).parquet(
            f"{self._folder}/{path}"
        )
        return [*retained_parts, {"path": path, "level": level}]

    def _stamp(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, table.schema).withColumn(
            "_version", F.lit(self._journal.length + 1)
        )

    def _read_parts(self, table: StoredTable, parts: list[_Part]) -> DataFrame:
        schema = f"{table.schema}, _version int, _period int"
        paths = [f"{self._folder}/{part['path']}" for part in parts]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        # Spark's partition discovery supports only one root path per read.
        path_groups = [[path] for path in paths] if table.dated_by else [paths]
        return union_all(
            self._spark.read.schema(schema).parquet(*group) for group in path_groups
        )

    @staticmethod
    def _newest(table: StoredTable, versions_df: DataFrame) -> DataFrame:
        if table.key:
            version_rank = F.row_number().over(
                Window.partitionBy(*table.key).orderBy(F.desc("_version"))
            )
            versions_df = versions_df.withColumn("_age", version_rank).filter(
                F.col("_age") == 1
            )
        return versions_df.drop("_version", "_age")


def to_epoch_day(column: str) -> Column:
    """Convert a date or timestamp column to the number of days since 1970-01-01."""
    return F.unix_date(F.col(column).cast("date"))


def _build_day_filter(table: StoredTable, days: Sequence[int]) -> Column:
    if not days:
        return F.lit(False)
    date_col = F.col(table.dated_by)
    start_date, end_date = (
        F.date_from_unix_date(F.lit(day)) for day in (min(days), max(days) + 1)
    )
    periods = {day - day % DAYS_PER_FOLDER for day in days}
    is_requested_day = F.expr(
        f"_period IN ({', '.join(map(str, periods))}) "
        f"AND unix_date(date({table.dated_by})) IN ({', '.join(map(str, days))})"
    )
    return is_requested_day & (date_col >= start_date) & (date_col < end_date)


def _sorted_writer(table: StoredTable, rows: DataFrame) -> DataFrameWriter:
    if table.dated_by is None:
        return (rows.sortWithinPartitions(*table.key) if table.key else rows).write
    epoch_day = to_epoch_day(table.dated_by)
    return (
        rows.withColumn("_period", epoch_day - F.pmod(epoch_day, DAYS_PER_FOLDER))
        .hint("rebalance", "_period")
        .sortWithinPartitions("_period", table.dated_by, *table.key)
        .write.partitionBy("_period")
    )
