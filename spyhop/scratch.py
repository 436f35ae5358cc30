"""Storage for intermediate results that survives executor loss.

Everything is written under ``spark.checkpoint.dir``, which must be shared by all cluster nodes.
The setting is optional only in local mode, which falls back to a temporary directory.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from spyhop.session import session_settings
from spyhop.sources.files import resolve_hadoop_path

_SETUP_LOCK = threading.Lock()

# Shuffle files are not read again once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, setting it up on first use."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitioning and row order."""
    get_shared_folder(frame.sparkSession)
    # A checkpoint retains its source's column IDs, which can break a later join between the two.
    return frame.toDF(*frame.columns).checkpoint(eager=True)


class ScratchSpace:
    """Stores a job's intermediate tables as Parquet under a dedicated scratch path.

    Unlike checkpoints, these tables support column pruning, give Spark size statistics, and can be
    deleted as soon as the job no longer needs them.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{uuid.uuid4().hex[:12]}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            frame.write.parquet(path, compression="zstd")
        _trigger_driver_gc(self._spark)
        table = self._spark.read.schema(frame.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._paths.pop(table))
            fs.delete(hadoop_path, True)


def _trigger_driver_gc(spark: SparkSession) -> None:
    """Trigger garbage collection in the driver JVM, unless running in local mode.

    Spark frees broadcasts only after a driver GC. On a cluster the driver runs no tasks and rarely
    collects, so broadcasts accumulate in jobs with many steps.
    """
    if not _is_local(spark.sparkContext.master):
        spark._jvm.System.gc()
        with suppress(Py4JError):
            _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release the JVM's freed native memory to the OS and return the diagnostic command's output.

    Compiling each step's code briefly uses a lot of native memory, which the C allocator then
    retains. Not all JVMs support this command.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the MBean server's implementation class, so call through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return invoke_method.invoke(mbean_server, arguments)


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def _create_temp_folder(master: str) -> str:
    if not _is_local(master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="spyhop-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
