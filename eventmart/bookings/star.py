"""Build the star schema of current bookings and define its data quality checks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import (
    ACTIVE,
    DIM_FLIGHT_SCHEMA,
    FACT_BOOKING_SCHEMA,
    FLIGHT_COLUMNS,
    get_added_fields,
)
from eventmart.bookings.state import route
from eventmart.functions.dates import date_key
from eventmart.functions.keys import hash_key
from eventmart.operators.checks import (
    Check,
    ForeignKey,
    NonNegative,
    NotEmpty,
    NotNull,
    Unique,
)
from eventmart.operators.dimensions import (
    calendar_dimension,
    hashed_dimension,
    look_up_key,
)

FACT_OPTIONAL_COLUMNS = ("event_timestamp", "booking_channel")
FACT_REQUIRED_COLUMNS = tuple(
    name for name in FACT_BOOKING_SCHEMA.names if name not in FACT_OPTIONAL_COLUMNS
)
FACT_MEASURES = ("passenger_count", "amount")

# Primary key of each dimension. The fact table's foreign key has the same name.
DIMENSION_KEYS = {"dim_date": "date_key", "dim_flight": "flight_key"}


class Star(NamedTuple):
    """The three gold tables."""

    dim_date: DataFrame
    dim_flight: DataFrame
    fact_booking: DataFrame


def is_active() -> Column:
    """Return whether a booking's status is exactly ACTIVE."""
    return F.col("booking_status") == ACTIVE


def build_dim_date(bookings: DataFrame) -> DataFrame:
    """Build the date dimension with one row per departure date."""
    return calendar_dimension(bookings, "departure_date")


def build_dim_flight(bookings: DataFrame) -> DataFrame:
    """Build the flight dimension with one row per flight number (including null) and route."""
    return hashed_dimension(bookings, FLIGHT_COLUMNS, "flight_key").withColumn(
        "route", route()
    )


def fact_rows(bookings: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build a fact row, including ``extra_columns``, per current booking with a flight number.

    Both foreign keys are computed from the booking's own columns. This matches a lookup in
    :func:`build_dim_date` and :func:`build_dim_flight` while avoiding the two joins.
    """
    complete_df = bookings.dropna(subset=["departure_date", *FLIGHT_COLUMNS])
    foreign_keys = {
        "date_key": date_key("departure_date"),
        "flight_key": hash_key(*FLIGHT_COLUMNS),
    }
    return _select_fact_columns(complete_df.withColumns(foreign_keys), extra_columns)


def build_fact_rows_by_lookup(
    bookings: DataFrame, dim_date: DataFrame, dim_flight: DataFrame
) -> DataFrame:
    """Build fact rows by looking up the surrogate keys stored in the given dimensions."""
    with_date_key = look_up_key(bookings, dim_date, ["departure_date"], "date_key")
    return _select_fact_columns(
        look_up_key(with_date_key, dim_flight, FLIGHT_COLUMNS, "flight_key")
    )


def _select_fact_columns(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    renamed_df = df.withColumnRenamed("event_id", "current_event_id")
    return renamed_df.select(*FACT_BOOKING_SCHEMA.names, *extra_columns)


def build_star_schema(bookings: DataFrame) -> Star:
    """Build the dimension and fact tables from the given current bookings only."""
    facts = fact_rows(bookings, get_added_fields(bookings.columns))
    return Star(build_dim_date(bookings), build_dim_flight(bookings), facts)


def build_star_checks(
    date_table: str = "dim_date",
    flight_table: str = "dim_flight",
    fact_table: str = "fact_booking",
) -> list[Check]:
    """Return the fourteen quality checks for these tables. List order sets the check numbers."""
    return [
        *map(NotEmpty, (date_table, flight_table, fact_table)),
        NotNull(date_table, ("date_key", "departure_date")),
        NotNull(flight_table, DIM_FLIGHT_SCHEMA.names),
        NotNull(fact_table, FACT_REQUIRED_COLUMNS),
        Unique(date_table, ("date_key",)),
        Unique(date_table, ("departure_date",)),
        Unique(flight_table, ("flight_key",)),
        Unique(flight_table, FLIGHT_COLUMNS),
        Unique(fact_table, ("booking_id",)),
        ForeignKey(fact_table, ("date_key",), date_table, ("date_key",)),
        ForeignKey(fact_table, ("flight_key",), flight_table, ("flight_key",)),
        NonNegative(fact_table, FACT_MEASURES),
    ]
