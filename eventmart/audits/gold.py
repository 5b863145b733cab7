"""Star schema audits: rows that fail data quality checks and changes pending for the next refresh."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import (
    AIRPORT_COLUMNS,
    FACT_BOOKING_SCHEMA,
    FLIGHT_COLUMNS,
)
from eventmart.bookings.star import (
    DIMENSION_KEYS,
    FACT_MEASURES,
    FACT_REQUIRED_COLUMNS,
    Star,
    fact_rows,
    is_active,
    build_star_checks,
)
from eventmart.bookings.state import BUSINESS_ORDER, get_current_state, route
from eventmart.functions.dates import date_key
from eventmart.functions.keys import hash_key, key_text
from eventmart.functions.measures import REVENUE_TYPE, sum_amounts, zero_if_null
from eventmart.functions.text import concat_matching_names
from eventmart.operators.checks import Unique, any_negative, any_null, find_orphan_keys
from eventmart.operators.dimensions import calendar_parts
from eventmart.operators.frames import union_all


def find_invalid_fact_rows(facts: DataFrame) -> DataFrame:
    """Return fact rows with null required values or negative measures, listing the failing columns."""
    return facts.where(
        any_null(FACT_REQUIRED_COLUMNS) | any_negative(FACT_MEASURES)
    ).withColumns(
        {
            "null_columns": concat_matching_names(
                {name: F.isnull(name) for name in FACT_REQUIRED_COLUMNS}
            ),
            "negative_columns": concat_matching_names(
                {name: F.col(name) < 0 for name in FACT_MEASURES}
            ),
        }
    )


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return the keys that fail each uniqueness check. ``distinct_rows = 1`` means exact duplicates."""

    def find_violations(check_number: int, check: Unique) -> DataFrame:
        table = getattr(star, check.table)
        row_counts = table.groupBy(*table.columns).count()
        key_counts = row_counts.groupBy(*check.columns).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        return key_counts.where("row_count > 1").select(
            F.lit(check_number).alias("check_number"),
            key_text(*map(F.col, check.columns)).alias("key_text"),
            "row_count",
            "distinct_rows",
        )

    checks = enumerate(build_star_checks(), start=1)
    return union_all(
        find_violations(n, check) for n, check in checks if isinstance(check, Unique)
    )


def find_orphan_fact_keys(star: Star) -> DataFrame:
    """Return foreign keys with no dimension row and the active revenue they exclude from reports."""
    measures = (
        F.count("*").alias("fact_rows"),
        sum_amounts(F.when(is_active(), F.col("amount"))).alias("active_revenue"),
    )
    facts = star.fact_booking
    return union_all(
        _label_dimension_keys(
            find_orphan_keys(facts, [key], getattr(star, name), [key], *measures), name
        )
        for name, key in DIMENSION_KEYS.items()
    )


def find_unused_dimension_members(star: Star) -> DataFrame:
    """Return dimension keys that no fact row references. Upserts never delete them."""
    row_count = F.count("*").alias("dimension_rows")
    return union_all(
        _label_dimension_keys(
            find_orphan_keys(
                getattr(star, name), [key], star.fact_booking, [key], row_count
            ),
            name,
        )
        for name, key in DIMENSION_KEYS.items()
    )


def find_attribute_mismatches(star: Star) -> DataFrame:
    """Return stored dimension values that differ from those derived from the row's date or flight.

    An incorrect weekday or route passes every table check, but reports put its ``fact_rows`` in
    the wrong group. Rows missing the date or either airport are skipped.
    """
    date_attributes = {
        "date_key": date_key("departure_date"),
        **calendar_parts("departure_date"),
    }
    flight_attributes = {"flight_key": hash_key(*FLIGHT_COLUMNS), "route": route()}

    def find_mismatches(
        dimension: str, required_columns: Sequence[str], attributes: dict[str, Column]
    ) -> DataFrame:
        key = DIMENSION_KEYS[dimension]
        comparisons = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("stored_value"),
                expected.cast("string").alias("expected_value"),
            )
            for column, expected in attributes.items()
        )
        members = getattr(star, dimension).dropna(subset=required_columns)
        value_pairs = members.select(key, F.inline(F.array(*comparisons)))
        mismatches = (
            value_pairs.where("NOT stored_value <=> expected_value")
            .groupBy(*value_pairs.columns)
            .agg(F.count("*").alias("dimension_rows"))
        )
        fact_counts = star.fact_booking.groupBy(key).agg(
            F.count("*").alias("fact_rows")
        )
        return _label_dimension_keys(
            mismatches.join(fact_counts, key, "left").fillna({"fact_rows": 0}),
            dimension,
        )

    date_mismatches = find_mismatches("dim_date", ["departure_date"], date_attributes)
    return date_mismatches.union(
        find_mismatches("dim_flight", AIRPORT_COLUMNS, flight_attributes)
    )


def find_unmatched_flights(events: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Return flights in ``events`` with no dimension match on flight number and both airports."""
    return find_orphan_keys(
        events,
        FLIGHT_COLUMNS,
        dim_flight,
        FLIGHT_COLUMNS,
        F.count("*").alias("event_count"),
        F.count_distinct("booking_id").alias("booking_count"),
        F.min("_ingested_at").alias("first_ingested_at"),
    )


def bookings_without_fact(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return bookings that the gold job skips because their latest event has no flight number.

    ``fact_state`` is STALE if an earlier refresh wrote a fact row, and ABSENT otherwise.
    """
    event_with_flight = F.when(
        F.isnotnull("flight_number"), F.struct(*BUSINESS_ORDER, "flight_number")
    )
    bookings = events.groupBy("booking_id").agg(
        F.max(F.struct(*BUSINESS_ORDER, "flight_number", "amount")).alias("latest"),
        F.max(event_with_flight).flight_number.alias("last_known_flight"),
    )
    existing_facts = (
        facts.select("booking_id").distinct().withColumn("fact_state", F.lit("STALE"))
    )
    skipped = bookings.where(F.isnull("latest.flight_number")).join(
        existing_facts, "booking_id", "left"
    )
    return skipped.select(
        "booking_id",
        F.col("latest.event_id").alias("current_event_id"),
        "latest.amount",
        F.coalesce("fact_state", F.lit("ABSENT")).alias("fact_state"),
        "last_known_flight",
    )


def build_fact_change_feed(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the inserts and updates that refreshing ``facts`` from ``events`` would apply.

    ``moves_back`` flags updates that overwrite the existing state with an older one.
    """
    row_struct = F.struct(
        *(name for name in FACT_BOOKING_SCHEMA.names if name != "booking_id")
    )
    revenue = F.when(is_active(), F.col("amount"))
    # A booking's existing rows all equal the new row if and only if their min and max both do.
    existing_facts = facts.groupBy("booking_id").agg(
        F.count("*").alias("stored_rows"),
        F.when(F.min(row_struct) == F.max(row_struct), F.max(row_struct)).alias(
            "stored_row"
        ),
        F.sum(revenue).alias("old_revenue"),
        F.max("event_timestamp").alias("stored_until"),
    )
    joined = fact_rows(get_current_state(events)).join(
        existing_facts, "booking_id", "left"
    )
    return joined.where(~row_struct.eqNullSafe(F.col("stored_row"))).select(
        "booking_id",
        F.when(F.isnull("stored_rows"), "INSERT")
        .otherwise("UPDATE")
        .alias("change_type"),
        zero_if_null("stored_rows").alias("stored_rows"),
        "current_event_id",
        "booking_status",
        zero_if_null("old_revenue").cast(REVENUE_TYPE).alias("old_revenue"),
        zero_if_null(revenue).cast(REVENUE_TYPE).alias("new_revenue"),
        (F.col("stored_until") > F.col("event_timestamp"))
        .eqNullSafe(True)
        .alias("moves_back"),
    )


def _label_dimension_keys(keys: DataFrame, dimension: str) -> DataFrame:
    key, *measures = keys.columns
    label = F.lit(dimension).alias("dimension_table")
    return keys.select(label, F.col(key).cast("string").alias("key_text"), *measures)
