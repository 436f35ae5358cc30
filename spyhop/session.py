"""SparkSession creation and recommended configuration.

The library returns the same results in any session; these settings only improve performance or
reduce clutter.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Random forest training shuffles split statistics as serialized objects at every tree level.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A single feature plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value and the list of active override values.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("spyhop")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block.

    Blocks in different threads may overlap; the last to exit restores the original value.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_value, overrides = _active_overrides.get((spark, name)) or (
            spark.conf.get(name, None),
            [],
        )
        spark.conf.set(name, value)
        overrides.append(value)
        _active_overrides[spark, name] = original_value, overrides
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            overrides.remove(value)
            restored_value = (
                overrides[-1] if overrides else _active_overrides.pop((spark, name))[0]
            )
            if restored_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored_value)
