"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    # Split partitions skewed by a hot store or product key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_CLUSTER_DEFAULTS = {
    # Streaming state holds a sum per series and week, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_LOCAL_DEFAULTS = {
    # Sales compress to four bytes per row, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
_MAX_CONCURRENT_JOBS = 8
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it.

    Values from ``settings`` or the cluster configuration take precedence over library defaults.
    """
    builder = SparkSession.builder.appName("shelfcast")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        _set_if_unset(spark, {**_LOCAL_DEFAULTS, "spark.sql.shuffle.partitions": cores})
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Force skew join optimization and, on a cluster, use the off-heap RocksDB state store.

    Called whenever a source table is opened, so the defaults also apply to caller-provided
    sessions. Values already set by the caller or the cluster are preserved.
    """
    _set_if_unset(
        spark, _SQL_DEFAULTS if _is_local(spark) else _SQL_DEFAULTS | _CLUSTER_DEFAULTS
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="shelfcast-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        checkpoint_dir = sc.getCheckpointDir()
        if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_mounted_folder(spark: SparkSession) -> str | None:
    """Return the checkpoint folder as a local path, or None for other schemes such as HDFS."""
    get_shared_folder(spark)
    scheme, _, path = spark.sparkContext.getCheckpointDir().partition(":")
    return path if scheme == "file" else None


def create_temporary_folder(parent: str) -> tempfile.TemporaryDirectory:
    """Create a temporary folder with its mounted parent's permissions, so executors can use it."""
    folder = tempfile.TemporaryDirectory(dir=parent, ignore_cleanup_errors=True)
    shutil.copymode(parent, folder.name)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps whose output is far larger than their input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the caller or the cluster already set it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle.

    Results are returned in input order. On failure, waits for all actions to finish and then
    raises the first exception in that order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
