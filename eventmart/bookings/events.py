"""Clean raw booking events: normalization, validation, deduplication and quarantine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import (
    BOOKING_CANCELLED,
    EVENT_FIELDS,
    EVENT_TYPES,
    TEXT_FIELDS,
    get_added_fields,
)
from eventmart.functions.dates import utc_timestamp_ntz
from eventmart.functions.keys import fingerprint, mark_non_nullable
from eventmart.functions.text import trim_lower, trim_upper
from eventmart.operators.latest import latest_per_key
from eventmart.operators.rules import RuleSet

# Normalization function for each text field. IDs keep their case.
FIELD_NORMALIZERS = {
    "event_id": F.trim,
    "event_type": trim_upper,
    "booking_id": F.trim,
    "flight_number": trim_upper,
    "departure_airport": trim_upper,
    "arrival_airport": trim_upper,
    "currency": trim_upper,
    "booking_channel": trim_lower,
}

# Airport code format. In Java regexes, "$" also matches before a final line terminator.
AIRPORT_CODE_PATTERN = "^[A-Z]{3}$"

# Row-level validation rules for normalized events. Failures are reported in this order.
EVENT_RULES = RuleSet(
    {
        "event_id_required": "event_id != ''",
        "booking_id_required": "booking_id != ''",
        "valid_event_type": f"event_type IN {EVENT_TYPES}",
        "event_timestamp_required": "event_timestamp IS NOT NULL",
        "departure_date_required": "departure_date IS NOT NULL",
        "valid_departure_airport": f"departure_airport RLIKE '{AIRPORT_CODE_PATTERN}'",
        "valid_arrival_airport": f"arrival_airport RLIKE '{AIRPORT_CODE_PATTERN}'",
        "different_airports": "departure_airport != arrival_airport",
        "positive_passenger_count": "passenger_count > 0",
        "non_negative_amount": "amount >= 0",
        "currency_is_eur": "currency = 'EUR'",
    }
)

# Optional rules that reject events that would produce no fact row or are future-dated.
STRICTER_RULES = RuleSet(
    {
        "flight_number_required": "flight_number != ''",
        "not_dated_after_loading": "event_timestamp <= _ingested_at",
    }
)

# Sort columns for deduplicating redelivered events, ingestion time first. The latest row is kept.
ARRIVAL_ORDER = ("_ingested_at", "event_timestamp", "_source_file")

# Sort columns for keeping the last ingested copy of a quarantined record. Text fields break ties.
QUARANTINE_ORDER = ("_ingested_at", "_ingestion_date", *TEXT_FIELDS, "_source_file")

# Safely repairable errors: padding (space, tab, CR, LF, no-break space) and known misspellings.
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"
VALUE_CORRECTIONS = {
    "event_type": {"BOOKING_CANCELED": BOOKING_CANCELLED},
    "currency": {"EURO": "EUR", "\N{EURO SIGN}": "EUR"},
}


def normalize(df: DataFrame) -> DataFrame:
    """Trim and case-normalize the text fields. Only plain spaces are trimmed; nulls stay null."""
    return df.withColumns(
        {name: normalizer(name) for name, normalizer in FIELD_NORMALIZERS.items()}
    )


def valid_events(df: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Normalize the records and return the valid ones, including duplicates."""
    return rules.valid(normalize(df))


def get_invalid_events(df: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Normalize the records and return the invalid ones with their failed rules."""
    return rules.invalid(normalize(df))


def get_delivery_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return ``ARRIVAL_ORDER`` plus the other non-key columns as deterministic tie-breakers."""
    return [
        *ARRIVAL_ORDER,
        *(c for c in columns if c not in ("event_id", *ARRIVAL_ORDER)),
    ]


def get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Keep the last ingested row per ``event_id``, even if its event time is earlier."""
    return latest_per_key(
        events, ["event_id"], get_delivery_sort_columns(events.columns)
    )


def clean_events(df: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Normalize, validate and deduplicate raw records into silver rows.

    Validation runs first, so an invalid redelivery never replaces a valid record.
    """
    valid_df = valid_events(df, rules)
    if "event_id_required" in rules.names:
        valid_df = valid_df.withColumn(
            "event_id", mark_non_nullable(F.col("event_id"), "")
        )
    return get_latest_deliveries(valid_df)


def quarantine_id() -> Column:
    """Hash a normalized record and its source file into an ID independent of ingestion time."""
    fields = (
        utc_timestamp_ntz(c) if c == "event_timestamp" else F.col(c)
        for c in EVENT_FIELDS
    )
    return fingerprint(*fields, F.col("_source_file"))


def quarantine_rows(df: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Return invalid records, deduplicated per file, with failed rules and ``quarantine_id``."""
    invalid_df = get_invalid_events(df, rules).withColumn(
        "quarantine_id", quarantine_id()
    )
    sort_columns = [*QUARANTINE_ORDER, *get_added_fields(df.columns)]
    return latest_per_key(invalid_df, ["quarantine_id"], sort_columns)


def repair_records(rejected_df: DataFrame) -> DataFrame:
    """Trim whitespace and fix known misspellings in normalized records. No values are imputed."""
    repaired_df = rejected_df.withColumns(
        {name: F.btrim(name, F.lit(WHITESPACE_CHARS)) for name in TEXT_FIELDS}
    )
    for name, corrections in VALUE_CORRECTIONS.items():
        repaired_df = repaired_df.replace(corrections, subset=[name])
    return repaired_df
