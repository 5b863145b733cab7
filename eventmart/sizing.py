"""Fixed task sizing, so that larger inputs use more tasks rather than more memory per task.

Spark sizes tasks by compressed bytes. A well-compressed table expands tenfold when sorted or
grouped in memory, so the default 128 MB of Parquet per task spills to disk.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target compressed input size per task, for both file scans and shuffle reads.
TASK_BYTES = 16 * 2**20

# The size that Spark reports for a table of unknown size.
UNKNOWN_BYTES = 2**63 - 1

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = threading.Lock()
_active_scopes: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count from the size of the inputs' source tables, without running a job."""
    return -(-sum(map(_estimate_input_bytes, inputs)) // TASK_BYTES)


def current_partitions(spark: SparkSession) -> int:
    """Return the partition count of the active :func:`small_tasks` scope, or 0 if there is none."""
    with _lock:
        return int(spark.conf.get(PARTITIONS_SETTING)) if _active_scopes[spark] else 0


@contextmanager
def small_tasks(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Temporarily shuffle into ``num_partitions`` and cap the task input size at ``TASK_BYTES``.

    Scopes may nest or overlap across threads. The first to enter applies its settings, and the last
    to exit restores the original ones. Query results are unaffected.
    """
    with _lock:
        if not _active_scopes[spark]:
            names = PARTITIONS_SETTING, *SIZE_SETTINGS
            previous = _saved_settings[spark] = {
                name: spark.conf.get(name, None) for name in names
            }
            to_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            for name in SIZE_SETTINGS:
                spark.conf.set(
                    name, min(to_bytes(previous[name] or str(TASK_BYTES)), TASK_BYTES)
                )
            spark.conf.set(PARTITIONS_SETTING, num_partitions)
        _active_scopes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scopes[spark] -= 1
            if not _active_scopes[spark]:
                del _active_scopes[spark]
                for name, value in _saved_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the source table sizes, ignoring sources of unknown size such as a micro-batch."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    tables = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(
        size for table in tables if (size := table.sizeInBytes()) < UNKNOWN_BYTES
    )
