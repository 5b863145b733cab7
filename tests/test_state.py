"""Tests for booking state and the star schema built from it."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventmart.bookings import star, state
from eventmart.operators.checks import enforce
from eventmart.reports.routes import route_performance, route_performance_of
from eventmart.sources.dataset import Dataset
from tests.builders import (
    at_hour,
    make_event,
    make_events_df,
    make_df,
    collect_tuples,
    values,
)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        (
            [make_event("E1"), make_event("E2", kind="CANCELLED", hour=1)],
            ("E2", "CANCELLED"),
        ),
        (
            [make_event("E1", hour=5), make_event("E2", kind="CANCELLED", loaded=900)],
            ("E1", "ACTIVE"),
        ),
        (
            [
                make_event("E1", kind="CANCELLED"),
                make_event("E2", kind="UPDATED", hour=1),
            ],
            ("E2", "ACTIVE"),
        ),
        ([make_event("E2"), make_event("E1", loaded=101)], ("E1", "ACTIVE")),
        ([make_event("E9"), make_event("E10")], ("E9", "ACTIVE")),
    ],
    ids=[
        "cancelled",
        "late older event",
        "reactivated",
        "tie in time",
        "tie in both times",
    ],
)
def test_current_state_selects_latest_event(spark, history, expected):
    current_df = state.get_current_state(make_events_df(spark, *history))
    assert collect_tuples(current_df, "event_id", "booking_status") == [expected]


def test_current_state_for_selected_bookings_uses_full_history(spark):
    events_df = make_events_df(
        spark, make_event("E1", hour=1), make_event("E2"), make_event("E3", "B2")
    )
    booking_ids_df = make_df(spark, "booking_id string", ("B1",), ("unknown",))
    assert values(
        state.get_current_state_for_bookings(booking_ids_df, events_df), "event_id"
    ) == ["E1"]


def test_event_exactly_at_cutoff_belongs_to_next_period(spark):
    events_df = make_events_df(
        spark, make_event("E1", hour=0), make_event("E2", hour=72)
    )
    states_df = state.get_state_as_of(
        events_df, [date(2025, 3, day) for day in (7, 3, 4, 6, 4)]
    )
    actual = [
        (as_of.day, event_id)
        for as_of, event_id in collect_tuples(states_df, "as_of_date", "event_id")
    ]
    assert actual == [(4, "E1"), (6, "E1"), (7, "E2")]


def test_booking_versions_collapse_only_consecutive_duplicate_states(spark):
    flights = [None, None, "ZZ1", None]
    history = (
        make_event(f"E{n}", hour=n, flight_number=flight)
        for n, flight in enumerate(flights)
    )
    versions_df = state.build_booking_versions(make_events_df(spark, *history))
    assert collect_tuples(
        versions_df, "version", "event_id", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "E0", at_hour(0), at_hour(2), False),
        (2, "E2", at_hour(2), at_hour(3), False),
        (3, "E3", at_hour(3), None, True),
    ]


def test_event_keeps_original_booking_until_correction_is_visible(spark):
    deliveries_df = make_events_df(
        spark,
        make_event("E1", "B1"),
        make_event("E1", "B2", loaded=200),
        make_event("E2", "B3"),
    )
    states_df = state.compare_booking_states(
        deliveries_df, F.col("_ingested_at") < at_hour(150), ["event_id"]
    )
    assert collect_tuples(
        states_df, "booking_id", F.col("of_all.event_id").alias("all"), "of_seen.*"
    ) == [
        ("B1", None, "E1"),
        ("B2", "E1", None),
        ("B3", "E2", "E2"),
    ]


def test_cancellation_before_creation_is_ignored(spark):
    events_df = make_events_df(
        spark,
        make_event("E1", kind="CANCELLED", hour=0),
        make_event("E2", hour=1),
        make_event("E3", hour=2),
        make_event("E4", kind="CANCELLED", hour=3),
        make_event("E5", "B2"),
        make_event("E6", "B3", kind="CANCELLED"),
    )
    creations_df = state.get_creations_with_cancellation(events_df)
    assert collect_tuples(creations_df, "event_id", "cancelled_after") == [
        ("E2", 7_200_000_000),
        ("E5", None),
    ]


def test_star_schema_deduplicates_dimensions_keeps_cancellations_and_passes_checks(
    spark,
):
    events_df = make_events_df(
        spark, make_event("E1", "B1"), make_event("E2", "B2", kind="CANCELLED")
    )
    star_schema = star.build_star_schema(state.get_current_state(events_df))
    flight_key = sha256(b"ZZ1||AAA||BBB").hexdigest()

    assert collect_tuples(star_schema.dim_date) == [
        (20250601, date(2025, 6, 1), 2025, 2, 6, "June", 1, 1)
    ]
    assert collect_tuples(star_schema.dim_flight) == [
        (flight_key, "ZZ1", "AAA", "BBB", "AAA-BBB")
    ]
    assert collect_tuples(star_schema.fact_booking) == [
        (
            "B1",
            "E1",
            20250601,
            flight_key,
            at_hour(0),
            "ACTIVE",
            1,
            Decimal(10),
            "EUR",
            "kiosk",
        ),
        (
            "B2",
            "E2",
            20250601,
            flight_key,
            at_hour(0),
            "CANCELLED",
            1,
            Decimal(10),
            "EUR",
            "kiosk",
        ),
    ]
    assert enforce(star_schema._asdict(), star.build_star_checks()).count() == 14


def test_results_match_with_and_without_dimension_joins(spark, awkward_dataset):
    bookings_df = state.get_current_state(Dataset(spark, awkward_dataset).silver)
    star_schema = star.build_star_schema(bookings_df)
    lookup_facts_df = star.build_fact_rows_by_lookup(
        bookings_df, star_schema.dim_date, star_schema.dim_flight
    )

    assert collect_tuples(star_schema.fact_booking) == collect_tuples(lookup_facts_df)
    assert (
        route_performance_of(bookings_df).collect()
        == route_performance(star_schema).collect()
    )
