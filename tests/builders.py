"""Helpers for building test data and collecting results."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.bookings.schema import EVENT_FIELDS, STORED_EVENT_SCHEMA
from eventmart.sources.parquet import ParquetTables

Record = dict[str, Any]

START = datetime(2025, 3, 3, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``, a Monday at midnight UTC."""
    return START + timedelta(hours=hours)


def make_event(
    event_id: str | None = "E1",
    booking_id: str | None = "B1",
    kind: str = "CREATED",
    hour: float = 0,
    loaded: float = 100,
    **fields: Any,
) -> Record:
    """Build a valid, normalized event that occurs at ``hour``, ingested at hour ``loaded``."""
    return {
        "event_id": event_id,
        "event_type": f"BOOKING_{kind}",
        "event_timestamp": at_hour(hour),
        "booking_id": booking_id,
        "flight_number": "ZZ1",
        "departure_airport": "AAA",
        "arrival_airport": "BBB",
        "departure_date": date(2025, 6, 1),
        "passenger_count": 1,
        "amount": Decimal("10.00"),
        "currency": "EUR",
        "booking_channel": "kiosk",
        "_source_file": "a.json",
        "_ingested_at": at_hour(loaded),
        "_ingestion_date": at_hour(loaded).date(),
        **fields,
    }


def make_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_events_df(spark: SparkSession, *events: Record) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(events, STORED_EVENT_SCHEMA), STORED_EVENT_SCHEMA
    )


def make_df(
    spark: SparkSession, schema_or_ddl: str | StructType, *rows: tuple
) -> DataFrame:
    """Create a DataFrame from tuples and a schema, given as a StructType or DDL string."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_records(df.select(*columns or ["*"]))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def json_line(record: Record) -> str:
    """Serialize a record's event fields to JSON, as a producer would."""

    def to_json_value(value: Decimal | date) -> float | str:
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    return json.dumps(
        {name: record[name] for name in EVENT_FIELDS}, default=to_json_value
    )


def write_landing_file(folder: Path, name: str, *lines: Record | str) -> None:
    """Write a JSON Lines file of events and raw lines."""
    serialized = (line if isinstance(line, str) else json_line(line) for line in lines)
    (folder / name).write_text(
        "".join(f"{text}\n" for text in serialized), encoding="utf-8"
    )


@contextmanager
def outage(table: str, after_writes: int = 0) -> Iterator[None]:
    """Fail writes to ``table`` after ``after_writes`` succeed, and assert that the block raises."""
    original_write = ParquetTables._write
    attempts = count()

    def failing_write(self: ParquetTables, name: str, *args: Any) -> None:
        if name == table and next(attempts) >= after_writes:
            raise OSError("storage outage")
        original_write(self, name, *args)

    with patch.object(ParquetTables, "_write", failing_write):
        with pytest.raises(Exception, match="storage outage"):
            yield


def delete_last_commit(checkpoint: Path) -> None:
    """Delete each query's last commit file to simulate a crash just after writing that batch."""
    for commits_dir in checkpoint.rglob("commits"):
        max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)).unlink()
