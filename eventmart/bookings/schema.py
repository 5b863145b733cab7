"""Schemas and constants for the booking tables.

An event is a full snapshot of one booking at its event time, never a partial update. Every field
is nullable, so that an incomplete record reaches row validation instead of failing the load.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types emitted by producers.
BOOKING_CREATED = "BOOKING_CREATED"
BOOKING_UPDATED = "BOOKING_UPDATED"
BOOKING_CANCELLED = "BOOKING_CANCELLED"
EVENT_TYPES = (BOOKING_CREATED, BOOKING_UPDATED, BOOKING_CANCELLED)

# Booking statuses.
ACTIVE = "ACTIVE"
CANCELLED = "CANCELLED"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source event fields, in table column order.
EVENT_SCHEMA = _build_schema(
    event_id=StringType(),
    event_type=StringType(),
    event_timestamp=TimestampType(),
    booking_id=StringType(),
    flight_number=StringType(),
    departure_airport=StringType(),
    arrival_airport=StringType(),
    departure_date=DateType(),
    passenger_count=IntegerType(),
    amount=DecimalType(10, 2),
    currency=StringType(),
    booking_channel=StringType(),
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
TEXT_FIELDS = tuple(
    field.name for field in EVENT_SCHEMA if field.dataType == StringType()
)

# Lineage metadata: source file and ingestion time.
LINEAGE_SCHEMA = _build_schema(
    _source_file=StringType(),
    _ingested_at=TimestampType(),
    _ingestion_date=DateType(),
)

# Schema of the bronze and silver tables.
STORED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, *LINEAGE_SCHEMA])

# Columns that jobs add to a stored event: three quarantine columns and the booking status.
DERIVED_COLUMNS = ("failed_rules", "is_valid", "quarantine_id", "booking_status")

# One raw line of a landing file.
LANDING_LINE_SCHEMA = _build_schema(
    source_file=StringType(),
    line_number=LongType(),
    landed_at=TimestampType(),
    line_text=StringType(),
)

# Dimension and fact tables of the star schema.
DIM_DATE_SCHEMA = _build_schema(
    date_key=LongType(),
    departure_date=DateType(),
    year=IntegerType(),
    quarter=IntegerType(),
    month=IntegerType(),
    month_name=StringType(),
    day_of_month=IntegerType(),
    day_of_week=IntegerType(),
)

DIM_FLIGHT_SCHEMA = _build_schema(
    flight_key=StringType(),
    flight_number=StringType(),
    departure_airport=StringType(),
    arrival_airport=StringType(),
    route=StringType(),
)

FACT_BOOKING_SCHEMA = _build_schema(
    booking_id=StringType(),
    current_event_id=StringType(),
    date_key=LongType(),
    flight_key=StringType(),
    event_timestamp=TimestampType(),
    booking_status=StringType(),
    passenger_count=IntegerType(),
    amount=DecimalType(10, 2),
    currency=StringType(),
    booking_channel=StringType(),
)

# A flight's natural key is its number and route. It excludes the departure date.
AIRPORT_COLUMNS = ("departure_airport", "arrival_airport")
FLIGHT_COLUMNS = ("flight_number", *AIRPORT_COLUMNS)


def get_added_fields(columns: Sequence[str]) -> list[str]:
    """Return the event fields added by schema evolution, beyond the twelve standard ones."""
    return [
        name
        for name in columns
        if name not in (*STORED_EVENT_SCHEMA.names, *DERIVED_COLUMNS)
    ]
