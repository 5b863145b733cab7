"""Spark session setup and helpers for caching and materializing intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eventmart.sources.folders import HadoopFileSystem

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Both groups of settings only affect performance and display: an externally created session gives
# the same results. The first group must be set before Spark starts.
STARTUP_SETTINGS = {
    # A refresh compiles many classes. These two settings let later runs and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The cluster configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_settings_lock = threading.RLock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("eventmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the number of buckets or state partitions to use, which AQE cannot coalesce later.

    This is the shuffle partition count, capped at the number of cores in local mode.
    """
    count = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(count, spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else count
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory that is deleted on exit. A cluster requires the
    setting, because a node-local directory would be lost along with its node.
    """
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="eventmart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for one run's tables and checkpoints."""
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, truncating its lineage.

    The result survives executor loss. Unlike a checkpoint, Parquet supports column pruning and
    provides the size statistics that Spark uses to choose broadcast joins.
    """
    return _write_and_reload(df, new_run_folder(df.sparkSession))


class IterationState:
    """Stores loop state like :func:`materialize`, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state before deleting the previous one, which it may depend on."""
        previous_dir, self._folder = self._folder, new_run_folder(df.sparkSession)
        materialized = _write_and_reload(df, self._folder)
        if previous_dir:
            HadoopFileSystem(df.sparkSession, previous_dir).discard(previous_dir)
        return materialized


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_to_local_relation(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a local relation for later plans. The row count must be bounded."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    The block holds a lock, so keep it short and never wait on a thread that may also call this.
    """
    with _settings_lock:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame, resizable: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block that runs several actions on it.

    Lost cache blocks are recomputed from lineage. AQE may coalesce the cached partitions, so that
    a small result is not later written as one file per shuffle partition. ``resizable=False``
    preserves the partitioning, which avoids a shuffle in later joins on the partitioning key.
    """
    if df.is_cached:
        yield df
        return
    setting = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(
            resizable
        ).lower()
    }
    with overridden(df.sparkSession, setting):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others still run to completion before its error is raised.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
