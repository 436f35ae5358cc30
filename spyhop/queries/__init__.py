"""Predefined queries that run the library's jobs with standard settings on Parquet tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Intermediate output is written to a new directory under the session's checkpoint directory.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "preparation",
    "features",
    "orders",
    "distributions",
    "evaluation",
    "streams",
    "experiments",
    "jobs",
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
