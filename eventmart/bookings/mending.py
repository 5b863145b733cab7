"""Repair a star schema that fails its data quality checks.

Upserts never delete, so a duplicate or incomplete row would otherwise fail every later refresh.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import (
    ACTIVE,
    CANCELLED,
    FACT_BOOKING_SCHEMA,
    FLIGHT_COLUMNS,
)
from eventmart.bookings.star import Star, build_dim_date, build_dim_flight
from eventmart.functions.dates import date_key, date_from_key
from eventmart.functions.keys import fingerprint, hash_key
from eventmart.functions.text import trim_lower, trim_upper
from eventmart.operators.joins import skew_join
from eventmart.operators.latest import latest_per_key
from eventmart.operators.rules import RuleSet
from eventmart.session import materialize

# Validation rules for fact rows. Both foreign keys are checked after repair.
FACT_RULES = RuleSet(
    {
        "booking_id_required": "booking_id IS NOT NULL",
        "current_event_id_required": "current_event_id IS NOT NULL",
        "known_date": "mended_date_key IS NOT NULL",
        "known_flight": "mended_flight_key IS NOT NULL",
        "known_status": f"mended_booking_status IN {ACTIVE, CANCELLED}",
        "non_negative_passenger_count": "passenger_count >= 0",
        "non_negative_amount": "amount >= 0",
        "currency_required": "currency IS NOT NULL",
    }
)

# Rejection reasons for valid rows: superseded by a later row, or a duplicate of a retained row.
SUPERSEDED_RULE = "latest_of_booking"
DUPLICATE_RULE = "stored_once"

REPAIRED_COLUMNS = ("date_key", "flight_key", "booking_status")
RECENCY_ORDER = ("event_timestamp", "current_event_id", "rejection_id")


def repair_star_schema(star: Star, events: DataFrame) -> tuple[Star, DataFrame]:
    """Return the repaired star schema and the rejected fact rows.

    The repair removes invalid nulls, duplicates, orphans and negative measures. Dimension rows are
    rebuilt from their natural key, or dropped if it is null. Missing dates are parsed from the
    date key, and missing flights are looked up in ``events``. Keys and statuses are trimmed and
    matched case-insensitively. Facts are remapped to the canonical keys, and the latest valid row
    is kept for each booking.

    Rejected rows are deduplicated and returned with their original values, ``failed_rules``, a
    stable ``rejection_id`` and the number of ``copies`` removed.
    """
    date_lookup = _build_date_key_lookup(star)
    flight_lookup = _build_flight_key_lookup(star, events)
    columns = star.fact_booking.columns
    hash_inputs = (
        F.unix_micros(name) if name == "event_timestamp" else F.col(name)
        for name in columns
    )
    facts = star.fact_booking.groupBy(columns).agg(F.count("*").alias("copies"))
    facts = _with_repaired_key(facts, date_lookup, "date_key", F.col("date_key"))
    facts = _with_repaired_key(
        facts, flight_lookup, "flight_key", trim_lower("flight_key")
    )
    facts = facts.withColumns(
        {
            "rejection_id": fingerprint(*hash_inputs),
            "mended_booking_status": trim_upper("booking_status"),
        }
    )

    valid_df, invalid_df = FACT_RULES.split(materialize(facts))
    latest_df = latest_per_key(valid_df, ["booking_id"], RECENCY_ORDER)
    superseded_df = valid_df.join(latest_df, "rejection_id", "left_anti")
    duplicate_df = latest_df.where("copies > 1").withColumn(
        "copies", F.col("copies") - 1
    )
    rejected_df = (
        invalid_df.drop("is_valid")
        .unionByName(superseded_df.withColumn("failed_rules", F.lit([SUPERSEDED_RULE])))
        .unionByName(duplicate_df.withColumn("failed_rules", F.lit([DUPLICATE_RULE])))
    )
    repaired_df = latest_df.withColumns(
        {name: F.col(f"mended_{name}") for name in REPAIRED_COLUMNS}
    )
    return (
        Star(
            build_dim_date(date_lookup),
            build_dim_flight(flight_lookup),
            repaired_df.select(columns),
        ),
        rejected_df.select(
            *FACT_BOOKING_SCHEMA.names, "failed_rules", "rejection_id", "copies"
        ),
    )


def _build_date_key_lookup(star: Star) -> DataFrame:
    """Map each stored ``date_key`` to its dates and their canonical keys (``proper``)."""
    fact_keys = star.fact_booking.select("date_key").distinct()
    parsed_dates = fact_keys.withColumn(
        "departure_date", date_from_key(F.col("date_key"))
    )
    dates = (
        star.dim_date.select(*parsed_dates.columns)
        .union(parsed_dates)
        .dropna(subset="departure_date")
    )
    return materialize(dates.withColumn("proper", date_key("departure_date")))


def _build_flight_key_lookup(star: Star, events: DataFrame) -> DataFrame:
    """Map each stored ``flight_key`` to its flights and their canonical keys (``proper``)."""
    fact_keys = star.fact_booking.select(
        trim_lower("flight_key").alias("flight_key")
    ).distinct()
    event_flights = build_dim_flight(events).join(fact_keys, "flight_key", "left_semi")
    flights = star.dim_flight.unionByName(event_flights).dropna(subset=FLIGHT_COLUMNS)
    return materialize(flights.withColumn("proper", hash_key(*FLIGHT_COLUMNS)))


def _with_repaired_key(
    facts: DataFrame, lookup: DataFrame, key: str, normalized_key: Column
) -> DataFrame:
    """Add the canonical key as ``mended_<key>``, null if the stored key is unknown or ambiguous."""
    alias, min_key = F.col("_alias"), F.min("proper")
    aliases = lookup.select(
        F.explode(F.array(normalized_key, "proper")).alias("_alias"), "proper"
    )
    resolved_key = F.when(F.bool_or(alias == F.col("proper")), alias).when(
        min_key == F.max("proper"), min_key
    )
    key_mapping = aliases.groupBy(alias).agg(resolved_key.alias(f"mended_{key}"))
    return skew_join(
        facts.withColumn("_alias", normalized_key), key_mapping, ["_alias"], "left"
    )
