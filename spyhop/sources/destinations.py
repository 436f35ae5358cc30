"""Destination tables for batch loads, in the Spark catalog or a SQL database."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spyhop.scratch import materialize, new_scratch_path
from spyhop.session import session_settings
from spyhop.sources.database import Database, quoted

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3

_OVERWRITE_ALL_PARTITIONS = {"spark.sql.sources.partitionOverwriteMode": "static"}


class Destination(ABC):
    """An existing table that batches are loaded into, matching columns by name."""

    name: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _write(self, df: DataFrame, truncate: bool) -> int:
        """Write a DataFrame already aligned to the table schema and return the row count."""

    def load(self, batch_df: DataFrame, truncate: bool = False) -> int:
        """Append ``batch_df`` and return the number of rows written.

        Columns are matched by name. Missing columns are filled with null, unknown columns raise
        before anything is written, and NaN is stored as null. With ``truncate``, existing rows
        are removed and the table definition is preserved.
        """
        row_count = self._write(
            _align_to_schema(batch_df, self.read().schema, self.name), truncate
        )
        log.info("loaded %d rows into %s", row_count, self.name)
        return row_count


@dataclass(frozen=True)
class CatalogTable(Destination):
    """A table in the Spark catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _write(self, df: DataFrame, truncate: bool) -> int:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        with session_settings(
            self.spark, _OVERWRITE_ALL_PARTITIONS if truncate else {}
        ):
            observed_df.write.insertInto(self.name, overwrite=truncate)
        row_count = observation.get["rows"]
        # Table options or the table format can override the session's partition overwrite mode.
        if truncate and self.read().count() > row_count:
            raise RuntimeError(
                f"{self.name} kept partitions of earlier rows; drop them by hand"
            )
        return row_count


@dataclass(frozen=True)
class DatabaseTable(Destination):
    """A table in a SQL database.

    Spark tasks commit independently and may be retried, so they write to a staging table. If its
    row count matches the batch, a single transaction copies the rows into the target; otherwise
    staging is retried. Each load is therefore atomic and writes the batch exactly once.
    """

    database: Database
    name: str

    def read(self) -> DataFrame:
        return self.database.table(self.name)

    def _write(self, df: DataFrame, truncate: bool) -> int:
        df = materialize(df)
        expected_count = df.count()
        columns = ", ".join(map(quoted, df.columns))
        delete_statements = [f"DELETE FROM {self.name}"] if truncate else []
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self.database.write(df.limit(0), staging_table)
            try:
                self.database.write(df, staging_table, mode="append")
                staged_count = self.database.query(
                    f"SELECT COUNT(*) n FROM {staging_table}"
                ).first()[0]
                if staged_count == expected_count:
                    insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                    return self.database.execute(*delete_statements, insert_sql)
            finally:
                self.database.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{self.name} is unchanged: {staged_count} rows arrived, not {expected_count}"
        )


@contextmanager
def scratch_table(
    spark: SparkSession, purpose: str, schema: str
) -> Iterator[CatalogTable]:
    """Yield a new, empty Parquet table in the shared scratch folder.

    The catalog entry is dropped on exit. The files are kept, so DataFrames read from it stay valid.
    """
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(
        name,
        path=new_scratch_path(spark, purpose),
        source="parquet",
        schema=StructType.fromDDL(schema),
    )
    try:
        yield CatalogTable(spark, name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _align_to_schema(
    batch_df: DataFrame, schema: StructType, table_name: str
) -> DataFrame:
    source_types = {name.lower(): data_type for name, data_type in batch_df.dtypes}
    unknown_columns = source_types.keys() - {name.lower() for name in schema.names}
    if unknown_columns:
        raise ValueError(
            f"table {table_name} has no column {', '.join(sorted(unknown_columns))}"
        )

    def align_column(target_field: StructField) -> Column:
        data_type = source_types.get(target_field.name.lower())
        column = F.lit(None) if data_type is None else F.col(target_field.name)
        if data_type in ("double", "float"):
            column = F.when(~F.isnan(column), column)
        return column.cast(target_field.dataType).alias(target_field.name)

    return batch_df.select(*map(align_column, schema))
