"""Named tables that jobs read, append to and upsert into.

:class:`CatalogWarehouse` delegates storage to a table format with ``MERGE`` support. Without one,
:mod:`eventmart.sources.parquet` provides the same interface on stock Spark and a shared directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventmart.operators.frames import empty_dataframe, union_all
from eventmart.operators.merge import (
    DELETE_FLAG_COLUMN,
    require_merge_key,
    exclude_deletes,
)
from eventmart.session import SHUFFLE_PARTITIONS
from eventmart.sizing import small_tasks, estimate_task_count


class Batch(NamedTuple):
    """Idempotency key for an append: unique to each batch and stable across replays."""

    writer: str
    number: int = 0

    @classmethod
    def of_stream(cls, df: DataFrame, batch_id: int) -> "Batch":
        """Return the idempotency key of the current micro-batch."""
        return cls(
            df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )


class Warehouse(ABC):
    """A set of tables, each of which has one writer at a time."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table can be read."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def read_stream(self, table: str) -> DataFrame:
        """Read an append-only table as a stream."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, creating it if necessary.

        Passing the merge ``key`` can make later upserts cheaper.
        """

    @abstractmethod
    def append(
        self, table: str, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` unless this batch was already appended, creating the table if necessary."""

    @abstractmethod
    def append_stream(
        self,
        table: str,
        writer: DataStreamWriter,
        schema: StructType,
        partition_by: Sequence[str],
        is_resuming: bool,
    ) -> StreamingQuery:
        """Start a streaming query that appends each row to the table exactly once.

        ``is_resuming`` indicates whether the checkpoint already contains earlier batches.
        """

    @abstractmethod
    def _merge(
        self, table: str, updates: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Merge updates into an existing table. The merge key must already be validated."""

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        key: Sequence[str],
        *,
        deduplicated: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        """Update rows that match on ``key`` and insert the rest, following ``merge`` semantics.

        Creates the table if necessary. Raises ``MergeKeyError`` before writing if the key is
        missing, null or duplicated in ``updates``. Pass ``deduplicated=True`` to skip the duplicate
        check when the updates are already aggregated by the key.
        """
        require_merge_key(updates, key, deduplicated)
        if self.exists(table):
            self._merge(table, updates, key, order)
        else:
            self.replace(table, exclude_deletes(updates), key)

    def sized_for(self, *inputs: str | DataFrame) -> AbstractContextManager[None]:
        """Return a ``small_tasks`` scope sized for the given tables and DataFrames."""
        return small_tasks(self.spark, self._partitions_for(*inputs))

    def _partitions_for(self, *inputs: str | DataFrame) -> int:
        return max(
            int(self.spark.conf.get(SHUFFLE_PARTITIONS)), self._tasks_for(*inputs)
        )

    def _tasks_for(self, *inputs: str | DataFrame) -> int:
        tables = [
            self.read(src)
            for src in inputs
            if isinstance(src, str) and self.exists(src)
        ]
        return estimate_task_count(
            *tables, *(src for src in inputs if not isinstance(src, str))
        )

    def by_key(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Partition ``df`` for a join with :meth:`read_by_key`. This is a no-op by default."""
        return df

    def read_by_key(self, table: str, key: Sequence[str]) -> DataFrame:
        """Read the table for a join on its merge key, avoiding a shuffle where possible."""
        return self.by_key(self.read(table), key)

    def read_or_empty(
        self, table: str, schema: StructType, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, by ``key`` if given, or return an empty DataFrame if it is missing."""
        if not self.exists(table):
            return empty_dataframe(self.spark, schema)
        return self.read_by_key(table, key) if key else self.read(table)

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Count the rows in each table with a single query."""
        labelled = union_all(
            self.read(name).select(F.lit(name).alias("name")) for name in tables
        )
        counts = labelled.agg(
            *(F.count_if(F.col("name") == name) for name in tables)
        ).first()
        return dict(zip(tables, counts, strict=True))


class CatalogWarehouse(Warehouse):
    """Tables in the session catalog, stored in a format such as ``delta`` or ``iceberg``."""

    def __init__(self, spark: SparkSession, table_format: str) -> None:
        super().__init__(spark)
        self.table_format = table_format

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def read_stream(self, table: str) -> DataFrame:
        return self.spark.readStream.table(table)

    def replace(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        df.write.saveAsTable(
            table, self.table_format, "overwrite", overwriteSchema=True
        )

    def append(
        self, table: str, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch, using Delta Lake's transaction options for idempotency.

        Formats that ignore these options write duplicates when a batch is replayed.
        """
        writer = df.write.options(txnAppId=batch.writer, txnVersion=batch.number)
        writer.saveAsTable(
            table, self.table_format, "append", list(partition_by) or None
        )

    def append_stream(
        self,
        table: str,
        writer: DataStreamWriter,
        schema: StructType,
        partition_by: Sequence[str],
        is_resuming: bool,
    ) -> StreamingQuery:
        return writer.partitionBy(*partition_by).toTable(
            table, format=self.table_format
        )

    def _merge(
        self, table: str, updates: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        def build_sort_key(alias: str) -> str:
            return f"struct({', '.join(f'{alias}.`{name}`' for name in order)})"

        merge_condition = " AND ".join(
            f"{table}.`{name}` = incoming.`{name}`" for name in key
        )
        is_newer = F.expr(
            f"{build_sort_key('incoming')} > {build_sort_key(table)}"
            if order
            else "true"
        )
        is_delete = F.expr(
            f"incoming.{DELETE_FLAG_COLUMN}"
            if DELETE_FLAG_COLUMN in updates.columns
            else "false"
        )
        assignments = {
            name: F.col(f"incoming.`{name}`")
            for name in updates.drop(DELETE_FLAG_COLUMN).columns
        }
        statement = updates.alias("incoming").mergeInto(table, F.expr(merge_condition))
        statement = statement.whenMatched(is_delete).delete()
        statement = statement.whenMatched(is_newer).update(assignments)
        statement.whenNotMatched(~is_delete).insert(assignments).merge()
