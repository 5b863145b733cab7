"""Checkpoint, trigger and state store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventmart.session import (
    SHUFFLE_PARTITIONS,
    cached,
    fixed_partition_count,
    overridden,
)
from eventmart.sources.folders import HadoopFileSystem
from eventmart.sources.warehouse import Batch, Warehouse

SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# State that never expires needs on-disk storage and changelog checkpointing. The last setting
# gives a stream-stream join one state store per partition instead of four.
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: f"{SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Optional session settings for checkpoints on local disk, as in tests. They delegate renames
# and checksums to Hadoop, which saves several shell commands per checkpoint file.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that resume from ``checkpoint``, a folder on shared storage.

    With a trigger ``interval`` such as ``"1 minute"``, a query runs until it is stopped. Without
    one, it uses the ``availableNow`` trigger and stops after processing the available data.

    ``state_partitions`` is fixed when the checkpoint is created. It defaults to the session's
    shuffle partition count, capped at the number of cores on a single machine.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def branch(self, name: str) -> StreamRunner:
        """Return a runner with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append each row to a table exactly once."""
        spark, writer = df.sparkSession, self._writer(df)
        is_resuming = bool(
            HadoopFileSystem(spark, self.checkpoint).names_in(
                f"{self.checkpoint}/offsets"
            )
        )
        with overridden(spark, self._settings(spark)):
            return warehouse.append_stream(
                table, writer, df.schema, partition_by, is_resuming
            )

    def for_each_update(
        self, aggregated_df: DataFrame, handler: Callable[[DataFrame, Batch], None]
    ) -> StreamingQuery:
        """Call ``handler`` with the updated rows of a streaming aggregation in each micro-batch.

        Rows contain totals, not deltas, so replaying a batch is idempotent. Each batch is cached so
        that the state is updated only once, however often the batch is read.
        """
        num_partitions = self._partitions(aggregated_df.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark 4.1 cannot cache a batch that retains the aggregate's sort order.
            # Coalescing drops that ordering from the plan without a shuffle.
            with cached(batch_df.coalesce(num_partitions)) as cached_df:
                handler(cached_df, Batch.of_stream(batch_df, batch_id))

        return self.for_each_batch(aggregated_df, process_batch)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. Incomplete batches are replayed."""
        writer = self._writer(df).outputMode("update").foreachBatch(handler)
        with overridden(df.sparkSession, self._settings(df.sparkSession)):
            return writer.start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def _partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or fixed_partition_count(spark)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the settings a query inherits at startup. Session values override the defaults."""
        defaults = (
            {} if spark.conf.get(STATE_PROVIDER, None) else ROCKSDB_STATE_SETTINGS
        )
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        return {**settings, SHUFFLE_PARTITIONS: str(self._partitions(spark))}


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            while not query.awaitTermination(1):
                for other in queries:
                    if failure := other.exception():
                        raise failure
    finally:
        for query in queries:
            query.stop()
