"""Helpers for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if ``new_path`` already exists."""
    fs, target_path = resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise OSError(f"another job has written {new_path} in the meantime")


class Journal:
    """An append-only commit log of numbered JSON files, where the latest is the current state.

    Entries are immutable and written atomically. To publish data atomically, write it to a new
    folder and then append an entry that references that folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.length = self._count_entries()

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        return read_json(self._spark, self._path(self.length)) if self.length else None

    def append(self, entry: Any) -> None:
        """Append an entry. Fails if another writer added one since this journal was opened."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        write_json(self._spark, temp_path, entry)
        rename(self._spark, temp_path, self._path(self.length + 1))
        self.length += 1

    def new_version(self) -> str:
        """Return a unique folder name for the data that the next entry will publish."""
        return f"version-{self.length + 1}-{uuid.uuid4().hex[:8]}"

    def _count_entries(self) -> int:
        """Count entries by binary search, since listing a large journal would slow every batch."""

        def is_missing(entry_number: int) -> bool:
            return not exists(self._spark, self._path(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _path(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:08d}.json"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
