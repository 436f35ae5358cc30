"""Run NumPy functions inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import spyhop
from spyhop.llm.texts import BLOCK_BYTES, TextBlock
from spyhop.scratch import new_scratch_path
from spyhop.sources.files import write_bytes

# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, Any]

# Keep batches small: each is copied several times into off-heap buffers that outlive the task.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}

_SHIPPING_LOCK = threading.Lock()
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    with _SHIPPING_LOCK:
        if spark.sparkContext.applicationId in _shipped_applications:
            return
        package_dir = Path(spyhop.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_applications.add(spark.sparkContext.applicationId)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    frame: DataFrame,
    argument: Column,
    compute: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``compute`` receives ``argument`` for a batch of rows and yields the results in row order, in
    any number of chunks. No other column is serialized to the Python worker.
    """
    ship_library(frame.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in compute(batch):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()
        _release_freed_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        frame.withColumn(result_col, compute_udf(argument))
        .withColumns({name: F.col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def with_text_columns(
    docs: DataFrame,
    text: str | Column,
    compute_block: Callable[[TextBlock], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Wrap :func:`with_computed_columns` for a function returning one row per text in a block."""

    def compute(texts: pa.Array) -> Iterator[Columns]:
        return map(compute_block, TextBlock.of(texts).split(block_bytes))

    return with_computed_columns(docs, to_utf8_bytes(text), compute, schema)


def map_partitions(
    frame: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches and return the rows it yields."""
    ship_library(frame.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_freed_memory()

    return frame.mapInArrow(transform_partition, spark_schema)


def map_batches(
    frame: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to one batch at a time using :func:`map_partitions`."""
    return map_partitions(
        frame,
        lambda batches: (columns for batch in batches for columns in transform(batch)),
        schema,
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by the integer ``keys`` and transform sorted batches of complete groups.

    Each call can process thousands of small groups, whereas ``applyInArrow`` makes one call per
    group. The caller must ensure that every group is small.
    """

    def transform_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            yield from transform(batch)

    sorted_df = frame.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(sorted_df, transform_groups, schema)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_numpy_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        in_last_group = np.all(
            [key == key[-1] for key in to_numpy_columns(batch, *keys)], axis=0
        )
        last_group_start = int(in_last_group.argmax())
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and any(pending[0][key][0] != batch[key][0] for key in keys):
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _release_freed_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would retain across tasks."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
