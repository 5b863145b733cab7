"""The ``warc`` data source for reading and appending to directories of web archives.

Planning packs whole files into partitions. Tasks parse each record's headers first and evaluate
pushed-down predicates on them. Blocks of matching records are read and decoded only as far as the
requested columns require; other blocks are skipped. Gzipped files without skip lengths must still
be decompressed to find the next record. All ``pyarrow.fs`` filesystems are supported.
"""

import io
import operator
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.llm.http_message import Message
from eventmart.llm.warc_format import BLANK_LINE, encode_record, read_records

COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
BLOCK_COLUMNS = {"http_headers": "string", "payload": "binary"}
DECODED_COLUMNS = {"http_status": "int", "content": "binary", "text": "string"}
COLUMN_TYPES = {
    "file": "string",
    **dict.fromkeys(COLUMN_TO_HEADER, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    **BLOCK_COLUMNS,
}
MESSAGE_COLUMNS = BLOCK_COLUMNS | DECODED_COLUMNS
BODY_COLUMNS = ("payload", "content", "text")

COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
BYTES_PER_ROW = 1024


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMN_TYPES)
) -> DataFrame:
    """Read records from a WARC file or directory tree, by default with all ``COLUMN_TYPES``.

    ``payload`` is the raw HTTP body, or the whole block for non-HTTP records. Optional columns are
    ``http_status``, ``content`` (dechunked and decompressed) and ``text``; the last two are null
    if decoding fails. Any other column, such as ``warc_ip_address``, maps to the record header
    with hyphens in place of underscores, and is null if that header is missing.
    Spark does not prune columns for Python data sources, so request only those you need.

    Spark also caches only one set of pushed-down predicates per loaded source. The always-true
    filter on ``file`` forces each query to push down its own. For the same reason, call this
    separately for each side of a join or union.
    """
    register(spark)
    types = COLUMN_TYPES | DECODED_COLUMNS
    names = dict.fromkeys(["file", *columns])
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in names)
    reader = spark.read.format(WarcSource.name()).schema(schema)
    records = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).load(path)
    return records.where("file != ''").select(*columns)


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Append rows of ``headers``, ``http_headers`` and ``payload`` to a directory as WARC files."""
    register(records.sparkSession)
    writer = records.select("headers", *BLOCK_COLUMNS).write.format(WarcSource.name())
    writer.option("fileBytes", file_bytes).mode("append").save(output_dir)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable predicate pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """Options: ``partitionBytes`` and ``minPartitions`` for reading, ``fileBytes`` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives can be added to a folder, but not overwritten")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", FILE_BYTES))
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int = PARTITION_BYTES
    min_partitions: int = 1
    predicates: tuple[datasource.Filter, ...] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.predicates = tuple(filter(_is_header_filter, filters))
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        file_predicates = [
            p for p in self.predicates if _get_filter_column(p) == "file"
        ]
        files = [
            file
            for file in _list_visible_files(self.path)
            if all(_evaluate_filter(p, {"file": file.path}) for p in file_predicates)
        ]
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            batch.append(row)
            batch_bytes += BYTES_PER_ROW + sum(
                len(row.get(name) or "") for name in BODY_COLUMNS
            )
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, self.schema)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        message_cols = [name for name in self.schema.names if name in MESSAGE_COLUMNS]
        extra_cols = set(self.schema.names).difference(COLUMN_TYPES, MESSAGE_COLUMNS)
        col_to_header = COLUMN_TO_HEADER | {
            name: name.lower().replace("_", "-") for name in extra_cols
        }
        filesystem, _ = fs.FileSystem.from_uri(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
            for headers, read_block in read_records(file):
                normalized_headers = {
                    name.lower(): value for name, value in headers.items()
                }
                row = {
                    col: normalized_headers.get(name)
                    for col, name in col_to_header.items()
                }
                length = int(normalized_headers["content-length"])
                row.update(file=path, headers=headers, content_length=length)
                if not all(
                    _evaluate_filter(predicate, row) for predicate in self.predicates
                ):
                    continue
                if message_cols:
                    message = Message(read_block(), row["content_type"])
                    row.update({name: getattr(message, name) for name in message_cols})
                yield row


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Stage task output in hidden files, and publish only the attempts that Spark commits."""

    folder: str
    file_bytes: int = FILE_BYTES

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(output_dir)
        members = (_encode(**row) for batch in iterator for row in _iter_rows(batch))
        names = []
        for first_member in members:
            names.append(f"archive-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/_{names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _encode(
    headers: list[tuple], http_headers: str | None, payload: bytes | None
) -> bytes:
    preamble = (
        b"" if http_headers is None else http_headers.encode("latin-1") + BLANK_LINE
    )
    return encode_record(headers, preamble + (payload or b""))


def _list_visible_files(uri: str) -> list[fs.FileInfo]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    if (entry := filesystem.get_file_info(path)).is_file:
        return [entry]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
        and not any(
            name.startswith(("_", ".")) for name in entry.path[len(path) :].split("/")
        )
    ]


def _is_header_filter(predicate: datasource.Filter) -> bool:
    return _get_filter_column(predicate) not in ("headers", *MESSAGE_COLUMNS)


def _get_filter_column(predicate: datasource.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, datasource.Not)
        else predicate.attribute[0]
    )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    value = row[_get_filter_column(predicate)]
    match predicate:
        case datasource.Not(child):
            child_result = _evaluate_filter(child, row)
            return None if child_result is None else not child_result
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case datasource.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return COMPARISONS[type(predicate)](value, predicate.value)
