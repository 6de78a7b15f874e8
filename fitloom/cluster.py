"""Cluster utilities for shared storage, reliable checkpoints and shipping this package to executors."""

import gc
import tempfile
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom.errors import InputError

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_BYTES_PER_CORE = 32 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_setup_lock = threading.RLock()
_defaults_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not is_single_machine(spark):
                raise InputError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
        return sc.getCheckpointDir()


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` with shuffle file cleanup enabled. DataFrames capture this setting at creation."""
    conf = df.sparkSession.conf
    with _setup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is not recomputed and survives executor loss.

    With ``free_shuffles``, upstream shuffle files are deleted immediately instead of on garbage collection.
    """
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return (_with_shuffle_cleanup(df) if free_shuffles else df).checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()


class CheckpointChain:
    """Checkpoints for an iterative computation. Writing a new checkpoint deletes the previous one's files."""

    def __init__(self):
        self._parts: list[DataFrame] = []

    def store(self, *parts: DataFrame) -> DataFrame:
        """Checkpoint ``parts`` sequentially and return their union. Invalidates the previously returned DataFrame."""
        parts = [checkpoint(part, free_shuffles=True) for part in parts]
        self.clear()
        self._parts = parts
        return reduce(DataFrame.union, parts)

    def clear(self) -> None:
        """Delete the checkpoint files of the most recently stored parts."""
        for part in self._parts:
            checkpoint_dir = (
                part._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            fs, hadoop_path = resolve_hadoop_path(part.sparkSession, checkpoint_dir)
            fs.delete(hadoop_path, True)
        self._parts = []


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    with _defaults_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def with_small_batches(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about ``n_bytes`` for this thread's jobs, unless the session sets its own limit."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_BATCH_BYTES_CONF)
    sc.setLocalProperty(_BATCH_BYTES_CONF, str(n_bytes))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_CONF, previous_value)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects that Spark uses to access ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        package_dir = Path(__file__).parent
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        # Spark serves the archive from the SparkFiles root directory and deletes it when the application ends.
        archive_path = Path(SparkFiles.getRootDirectory()) / "outgoing" / "fitloom.zip"
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        sc.addPyFile(str(archive_path.resolve()))
        _contexts_with_package.add(sc)


@cache
def settle_worker() -> None:
    """Exclude loaded modules from garbage collection, once per Python worker. Call this from inside a task.

    Spark runs garbage collection after every task, and traversing those modules takes longer than a short task.
    """
    gc.freeze()


def parallelism(spark: SparkSession) -> int:
    """Estimate the number of task slots. Under dynamic allocation, the current executors understate capacity."""
    n_cores = spark.sparkContext.defaultParallelism
    if (
        is_single_machine(spark)
        or spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true"
    ):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_small(
    table: DataFrame, bytes_per_core: int = MIN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a table that is too small to use all cores. Intended for expensive per-row processing."""
    n_cores = parallelism(table.sparkSession)
    n_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        table
        if n_bytes >= bytes_per_core * n_cores
        else table.repartition(n_cores, table[0])
    )


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
