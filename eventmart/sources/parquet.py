"""Plain Parquet tables for clusters without a table format.

Spark can neither merge into Parquet nor overwrite a directory that it is reading. Upserts are
therefore copy-on-write: the target is rewritten to a new directory, which then becomes the table
location. A failed write leaves the table unchanged. The data is bucketed by the merge key, so the
next upsert shuffles only the incoming rows.

:class:`ParquetCatalog` registers tables by name in the Spark catalog.
:class:`ParquetWarehouse` needs no persistent catalog, only a shared directory.
"""

import re
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from json import loads
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventmart.operators.frames import empty_dataframe
from eventmart.operators.merge import conform_to_target, merge
from eventmart.session import fixed_partition_count
from eventmart.sizing import current_partitions, small_tasks
from eventmart.sources.folders import HadoopFileSystem
from eventmart.sources.landing import MAX_FILE_AGE_OPTIONS
from eventmart.sources.warehouse import Batch, Warehouse

# How many of the table versions written by a run are retained for in-flight readers.
RETAINED_VERSIONS = 3

# Every upsert rewrites the whole table, so use strong compression unless the session sets a codec.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"


class ParquetTables(Warehouse):
    """Base class for warehouses that write each table version to a separate directory.

    By default, the bucket count starts at the session's shuffle partition count and grows with the
    table. Passing ``buckets`` fixes the count; existing tables adopt it on their next upsert.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None) -> None:
        super().__init__(spark)
        self.buckets = buckets or fixed_partition_count(spark)
        self._may_grow = not buckets
        self._written: dict[str, list[str]] = defaultdict(list)

    @abstractmethod
    def _home(self, table: str) -> str:
        """Return the base directory under which the table's new directories are created."""

    @abstractmethod
    def _location(self, table: str) -> str:
        """Return the table's current data directory."""

    @abstractmethod
    def _stored_buckets(self, table: str) -> int:
        """Return the table's bucket count, or 0 unless it was last written with a key."""

    @abstractmethod
    def _partition_columns(self, table: str) -> Sequence[str] | None:
        """Return the table's partition columns, or None if they are not yet determined."""

    @abstractmethod
    def _switch(
        self, table: str, writer: DataFrameWriter, schema: StructType, layout: str
    ) -> str:
        """Write to a new directory, point the table at it and return its path."""

    def by_key(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition by ``key``. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self._partitions_for(df), *key)

    def read_stream(self, table: str) -> DataFrame:
        if self._stored_buckets(table):
            raise ValueError(
                f"{table} is no append-only table, so it cannot feed a stream"
            )
        schema = self.read(table).schema
        reader = self.spark.readStream.schema(schema).options(**MAX_FILE_AGE_OPTIONS)
        return reader.parquet(self._location(table)).select(schema.names)

    def replace(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        if key:
            buckets = self._partitions_for(df)
            with small_tasks(self.spark, buckets):
                self._write(table, df.repartition(buckets, *key), key, (), buckets)
        else:
            self._write(table, df, (), self._partition_columns(table) or ())

    def append(
        self, table: str, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> None:
        """Stage the batch, then move it into the table. A replay moves only the remaining files."""
        self._prepare_append(table, df.schema, partition_by)
        staging_dir, attempt_dir = self._aside(table, batch)
        if not attempt_dir:
            attempt_dir = f"{staging_dir}/{uuid4().hex}"
            partition_cols = self._partition_columns(table)
            writer = conform_to_target(df, self.read(table)).write
            writer = writer.partitionBy(
                *(partition_by if partition_cols is None else partition_cols)
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(attempt_dir)
        HadoopFileSystem(self.spark, staging_dir).move_data_files(
            attempt_dir, self._location(table)
        )

    def append_stream(
        self,
        table: str,
        writer: DataStreamWriter,
        schema: StructType,
        partition_by: Sequence[str],
        is_resuming: bool,
    ) -> StreamingQuery:
        batches_dir = f"{self._home(table)}/batches"
        if not is_resuming and HadoopFileSystem(self.spark, batches_dir).exists(
            batches_dir
        ):
            raise ValueError(
                f"{table} was filled under another checkpoint, and would get repeats"
            )
        self._prepare_append(table, schema, partition_by)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch.of_stream(batch_df, batch_id)
            if self._aside(table, batch)[1]:
                # A stateful stream commits its state only when the batch is computed.
                batch_df.write.format("noop").mode("overwrite").save()
            self.append(table, batch_df, batch, partition_by)

        return writer.foreachBatch(append_batch).start()

    def _merge(
        self, table: str, updates: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        batches_dir = f"{self._home(table)}/batches"
        if HadoopFileSystem(self.spark, batches_dir).exists(batches_dir):
            raise ValueError(f"{table} is append-only")
        buckets = self._partitions_for(table, updates)
        with small_tasks(self.spark, buckets):
            target = self.read_by_key(table, key)
            if buckets != self._stored_buckets(table):
                target = target.repartition(buckets, *key)
            merged = merge(target, updates.repartition(buckets, *key), key, order)
            self._write(table, merged, key, (), buckets)

    def _partitions_for(self, *inputs: str | DataFrame) -> int:
        """Return one count for shuffle partitions and buckets, to avoid reshuffling by the key.

        When the count is too small it grows with headroom, since each change reshuffles the tables.
        """
        if not self._may_grow:
            return self.buckets
        bucket_counts = (
            self._stored_buckets(src) for src in inputs if isinstance(src, str)
        )
        current = max(self.buckets, current_partitions(self.spark), *bucket_counts)
        required = self._tasks_for(*inputs)
        return current if required <= current else 2 * required

    def _aside(self, table: str, batch: Batch) -> tuple[str, str | None]:
        """Return the batch's staging directory and the path of its successful attempt, if any."""
        staging_dir = f"{self._home(table)}/batches/{batch.writer}/{batch.number}"
        fs = HadoopFileSystem(self.spark, staging_dir)
        attempts = (f"{staging_dir}/{name}" for name in fs.names_in(staging_dir))
        return staging_dir, next(
            (path for path in attempts if fs.exists(f"{path}/_SUCCESS")), None
        )

    def _prepare_append(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        if not self.exists(table):
            self._write(table, empty_dataframe(self.spark, schema), (), partition_by)
        elif self._stored_buckets(table):
            raise ValueError(
                f"{table} is kept by upserts, so nothing can be appended to it"
            )

    def _write(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        buckets: int = 0,
    ) -> None:
        writer = df.write.format("parquet").partitionBy(*partition_by)
        writer = writer.option("compression", self.spark.conf.get(CODEC_SETTING, CODEC))
        if key:
            writer = writer.bucketBy(buckets, *key).sortBy(*key)
        versions = self._written[table]
        versions.append(
            self._switch(table, writer, df.schema, self._layout(key, buckets))
        )
        if len(versions) > RETAINED_VERSIONS:
            HadoopFileSystem(self.spark, versions[0]).discard(versions.pop(0))

    def _layout(self, key: Sequence[str], buckets: int) -> str:
        """Return the directory name suffix that encodes the bucket count and key."""
        return (
            f"-{buckets}-by-{'+'.join(quote(name, '') for name in key)}" if key else ""
        )


class ParquetCatalog(ParquetTables):
    """Parquet tables registered in the session catalog, so SQL can query them by name.

    If a table's schema and bucketing already match, only its location is updated. Otherwise it is
    swapped for a new table. A managed table is renamed rather than dropped to preserve its files.
    """

    NEXT = "__eventmart_next"
    LAYOUT_PARTS = (
        "columns",
        "num_buckets",
        "bucket_columns",
        "sort_columns",
        "provider",
        "type",
    )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(name := self._name(table))
        return self.spark.table(name)

    def append(
        self, table: str, df: DataFrame, batch: Batch, partition_by: Sequence[str] = ()
    ) -> None:
        super().append(table, df, batch, partition_by)
        if self._partition_columns(table):
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def _prepare_append(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        self._finish_swap(table)
        super()._prepare_append(table, schema, partition_by)
        metadata = self._describe(table)
        sink_log = f"{metadata['location']}/_spark_metadata"
        if metadata["provider"] != "parquet" or HadoopFileSystem(
            self.spark, sink_log
        ).exists(sink_log):
            raise ValueError(
                f"{table} is no plain Parquet table, and would not show added files"
            )

    def _home(self, table: str) -> str:
        namespace, _, name = table.rpartition(".")
        catalog = self.spark.catalog
        database = catalog.getDatabase(namespace or catalog.currentDatabase())
        return f"{database.locationUri}/{name}.data"

    def _location(self, table: str) -> str:
        return self._describe(table)["location"]

    def _stored_buckets(self, table: str) -> int:
        return (
            int(self._describe(table).get("num_buckets", 0))
            if self.exists(table)
            else 0
        )

    def _partition_columns(self, table: str) -> Sequence[str] | None:
        return (
            self._describe(table).get("partition_columns", ())
            if self.exists(table)
            else None
        )

    def _switch(
        self, table: str, writer: DataFrameWriter, schema: StructType, layout: str
    ) -> str:
        path = f"{self._home(table)}/{uuid4().hex}{layout}"
        staging_table = table + self.NEXT
        self._finish_swap(table)
        writer.saveAsTable(staging_table, path=path)
        if self.spark.catalog.tableExists(table):
            old = self._describe(table)
            new = self._describe(staging_table)
            same_layout = all(
                old.get(field) == new.get(field) for field in self.LAYOUT_PARTS
            )
            if same_layout and "partition_columns" not in old:
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=path
                )
            elif old["type"] == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {table}")
            else:
                self.spark.sql(
                    f"ALTER TABLE {table} RENAME TO {table}__before_{uuid4().hex[:8]}"
                )
        self._finish_swap(table)
        return path

    def _finish_swap(self, table: str) -> None:
        """Promote the staging table if the target is missing, else drop it but keep its files."""
        if self._name(table) != table:
            self.spark.sql(f"ALTER TABLE {table}{self.NEXT} RENAME TO {table}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}{self.NEXT}")

    def _name(self, table: str) -> str:
        """Resolve the table name, falling back to the staging table after an interrupted swap."""
        exists = self.spark.catalog.tableExists
        return (
            table + self.NEXT
            if not exists(table) and exists(table + self.NEXT)
            else table
        )

    def _describe(self, table: str) -> dict:
        return loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._name(table)} AS JSON").first()[0]
        )


class ParquetWarehouse(ParquetTables):
    """Versioned Parquet tables under ``root``. Reads use the latest committed version.

    ``initial`` provides seed data for each table until its first write, so existing data can be
    used without modifying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, buckets)
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self._schemas: dict[str, StructType] = {}
        self._folders = HadoopFileSystem(spark, root)

    def exists(self, table: str) -> bool:
        return table in self.initial or self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        if path := self._current(table):
            schema = self._schema(path)
            return self.spark.read.schema(schema).parquet(path).select(schema.names)
        if table not in self.initial:
            raise LookupError(f"There is no table {table} in {self.root}")
        return self.initial[table]

    def read_by_key(self, table: str, key: Sequence[str]) -> DataFrame:
        path = self._current(table)
        buckets = self._stored_buckets(table)
        if not path or not path.endswith(self._layout(key, buckets)):
            return super().read_by_key(table, key)
        with self._passing_table() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({self._schema(path).toDDL()}) USING parquet "
                f"CLUSTERED BY (`{'`, `'.join(key)}`) INTO {buckets} BUCKETS "
                "LOCATION {folder}",
                folder=self._folders.qualified(path),
            )
            return self.spark.table(temp_table)

    def _home(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _location(self, table: str) -> str:
        if not self._current(table):
            self.replace(table, self.read(table))
        return self._current(table)

    def _stored_buckets(self, table: str) -> int:
        match = re.match(
            r"v\d+-(\d+)-by-", (self._current(table) or "").rpartition("/")[2]
        )
        return int(match[1]) if match else 0

    def _partition_columns(self, table: str) -> Sequence[str] | None:
        if not (path := self._current(table)):
            return () if table in self.initial else None
        columns = []
        while names := [
            name for name in self._folders.names_in(path) if re.search("[=.]", name)
        ]:
            if "=" not in names[0]:
                return columns
            columns.append(names[0].partition("=")[0])
            path = f"{path}/{names[0]}"
        return columns or None

    def _switch(
        self, table: str, writer: DataFrameWriter, schema: StructType, layout: str
    ) -> str:
        path = (
            f"{self._home(table)}/v{max(self._numbered(table), default=0) + 1}{layout}"
        )
        if layout:
            with self._passing_table() as temp_table:
                writer.saveAsTable(temp_table, path=self._folders.qualified(path))
        else:
            writer.save(path)
        if not any(name.endswith(".parquet") for name in self._folders.names_in(path)):
            empty_dataframe(self.spark, schema).write.parquet(f"{path}/_columns/empty")
        self._folders.create(f"{path}/_complete")
        self._schemas[path] = schema.toNullable()
        return path

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only through its catalog."""
        name = f"eventmart_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _schema(self, path: str) -> StructType:
        if path not in self._schemas:
            placeholder_path = f"{path}/_columns/empty"
            schema_path = (
                placeholder_path if self._folders.exists(placeholder_path) else path
            )
            self._schemas[path] = self.spark.read.parquet(schema_path).schema
        return self._schemas[path]

    def _numbered(self, table: str) -> dict[int, str]:
        """Map version numbers to their directories, including uncommitted versions."""
        base_dir = self._home(table)
        matches = (
            re.fullmatch(r"v(\d+).*", name) for name in self._folders.names_in(base_dir)
        )
        return {int(match[1]): f"{base_dir}/{match[0]}" for match in matches if match}

    def _current(self, table: str) -> str | None:
        newest_first = (
            path for _, path in sorted(self._numbered(table).items(), reverse=True)
        )
        committed = (
            path for path in newest_first if self._folders.exists(f"{path}/_complete")
        )
        return next(committed, None)
