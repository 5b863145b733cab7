"""Read JSON Lines files of booking events using the declared schema.

Parsing is permissive, with no schema inference. Values of the wrong type become null, unknown
fields are dropped, blank lines are skipped, and lines that are not JSON objects become all-null
rows. Row validation handles these cases downstream. Integer timestamps are parsed as epoch
seconds, so epoch milliseconds produce far-future values, which ``STRICTER_RULES`` reject.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.bookings.schema import EVENT_SCHEMA
from eventmart.functions.dates import utc_date
from eventmart.functions.text import decode_path, file_name
from eventmart.operators.joins import materialize_lookup

# Standard JSON with ISO 8601 timestamps. Without explicit formats, Spark would parse "12345" as a
# year and "10:30" as a time on the load date.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd['T'][ ]HH:mm[:ss[.SSSSSSSSS]][XXX][X]",
    "timeZone": "UTC",
}

# By default, a file stream skips new files modified more than a week before the latest file.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Include subdirectories and read each file once. Without this option, a stream rereads its whole
# batch for every file name that contains a glob character, such as "copy[1].json".
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def read_landing(
    spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read all records from a directory, file or glob pattern, adding ``_source_file``."""
    reader = spark.read.schema(schema).options(
        **JSON_OPTIONS, **RECURSIVE_LOOKUP_OPTIONS
    )
    return _with_source_file(reader.json(path))


def stream_landing(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Stream records from a landing directory, adding ``_source_file``."""
    options = JSON_OPTIONS | RECURSIVE_LOOKUP_OPTIONS | MAX_FILE_AGE_OPTIONS
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_source_file(reader.json(path))


def with_load_time(records: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``_ingested_at`` and its UTC date, defaulting to the query or batch timestamp."""
    return _with_ingestion_columns(
        records, F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    )


def with_arrival_time(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add the :func:`with_load_time` columns using the earliest ``landed_at`` per ``source_file``.

    Files are matched by name. Those missing from ``arrivals`` get the query or batch timestamp.
    """
    earliest = F.min("landed_at").alias("landed_at")
    lookup = materialize_lookup(arrivals.groupBy("source_file").agg(earliest))
    joined = records.join(
        lookup, file_name("_source_file") == lookup["source_file"], "left"
    )
    enriched = _with_ingestion_columns(
        joined, F.coalesce(lookup["landed_at"], F.current_timestamp())
    )
    return enriched.drop(lookup["source_file"], lookup["landed_at"])


def _with_ingestion_columns(records: DataFrame, timestamp: Column) -> DataFrame:
    return records.withColumns(
        {"_ingested_at": timestamp, "_ingestion_date": utc_date(timestamp)}
    )


def _with_source_file(records: DataFrame) -> DataFrame:
    return records.withColumn("_source_file", decode_path("_metadata.file_path"))
