"""Tests for quarantine replay and star schema repair."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from eventmart.audits.gold import find_attribute_mismatches
from eventmart.bookings.events import EVENT_RULES
from eventmart.bookings.mending import repair_star_schema
from eventmart.bookings.schema import (
    DIM_DATE_SCHEMA,
    DIM_FLIGHT_SCHEMA,
    FACT_BOOKING_SCHEMA,
)
from eventmart.bookings.star import Star
from eventmart.operators.checks import DataQualityError
from eventmart.plans import stages
from eventmart.plans.maintenance import repair_gold, replay_quarantine
from eventmart.plans.tables import TABLES
from eventmart.sources.dataset import Dataset
from tests.builders import (
    at_hour,
    make_event,
    make_events_df,
    make_df,
    outage,
    collect_records,
    collect_tuples,
)


def test_replay_inserts_repaired_events_once_without_overwriting(spark, warehouse):
    # The whitespace padding and misspellings are synthetic test data.
    bronze_df = make_events_df(
        spark,
        make_event("\tE1", kind="CANCELED", currency="\N{EURO SIGN}"),
        make_event("E2"),
        make_event("E2", loaded=200, currency="euro", amount=Decimal(99)),
        make_event("E3", currency="USD"),
    )
    warehouse.replace("bronze", bronze_df)
    stages.build_silver(warehouse, "bronze", TABLES.silver, "quarantine")

    def replay():
        return collect_records(
            replay_quarantine(warehouse, warehouse.read("quarantine"))
        )

    assert replay() == [make_event("E1", kind="CANCELLED")]
    assert replay() == []
    assert collect_tuples(warehouse.read(TABLES.silver), "event_id", "amount") == [
        ("E1", 10),
        ("E2", 10),
    ]


def test_repair_rekeys_recoverable_facts_and_reports_rejection_reasons(spark):
    zz1_key, zz2_key = (sha256(f"ZZ{n}||AAA||BBB".encode()).hexdigest() for n in (1, 2))

    def make_fact(
        booking_id,
        date_key=20250601,
        flight_key=zz1_key,
        hour=0,
        status="ACTIVE",
        amount=1,
    ):
        return (
            booking_id,
            f"E{hour}",
            date_key,
            flight_key,
            at_hour(hour),
            status,
            1,
            Decimal(amount),
            "EUR",
            None,
        )

    corrupt_star = Star(
        make_df(spark, DIM_DATE_SCHEMA, (7, date(2025, 6, 1), 2025, 2, 6, None, 1, 0)),
        make_df(
            spark,
            DIM_FLIGHT_SCHEMA,
            ("old", "ZZ1", "AAA", "BBB", None),
            ("shared", "ZZ1", "AAA", "BBB", "AAA-BBB"),
            ("shared", "ZZ3", "AAA", "BBB", "AAA-BBB"),
            ("nameless", None, "AAA", "BBB", "AAA-BBB"),
        ),
        make_df(
            spark,
            FACT_BOOKING_SCHEMA,
            make_fact("B1", date_key=7, flight_key="old", status="active"),
            make_fact("B4", flight_key=f" {zz2_key.upper()}"),
            *[make_fact("B2", date_key=20250602, flight_key=zz2_key, hour=1)] * 2,
            make_fact("B2"),
            make_fact("B3", date_key=8, flight_key="shared", amount=-1),
        ),
    )
    repaired_star, rejected_df = repair_star_schema(
        corrupt_star, make_events_df(spark, make_event(flight_number="ZZ2"))
    )

    expected_facts = [
        make_fact("B1"),
        make_fact("B2", 20250602, zz2_key, hour=1),
        make_fact("B4", flight_key=zz2_key),
    ]
    assert collect_tuples(repaired_star.fact_booking) == expected_facts
    assert collect_tuples(repaired_star.dim_date, "date_key", "day_of_week") == [
        (20250601, 1),
        (20250602, 2),
    ]
    assert collect_tuples(repaired_star.dim_flight, "flight_number") == [
        ("ZZ1",),
        ("ZZ2",),
        ("ZZ3",),
    ]
    assert collect_tuples(rejected_df, "booking_id", "failed_rules", "copies") == [
        ("B2", ["latest_of_booking"], 1),
        ("B2", ["stored_once"], 1),
        ("B3", ["known_date", "known_flight", "non_negative_amount"], 1),
    ]


def test_interrupted_repair_completes_on_rerun(spark, awkward_dataset):
    warehouse = Dataset(spark, awkward_dataset).sandbox(TABLES.silver, *TABLES.star)
    with pytest.raises(DataQualityError):
        stages.validate_gold(warehouse, *TABLES.star)
    with outage(TABLES.flights):
        repair_gold(warehouse)
    snapshot = {
        name: collect_tuples(warehouse.read(name))
        for name in (TABLES.facts, TABLES.rejected_facts)
    }
    repair_gold(warehouse)

    stages.validate_gold(warehouse, *TABLES.star)
    assert find_attribute_mismatches(Star(*map(warehouse.read, TABLES.star))).isEmpty()
    assert {name: collect_tuples(warehouse.read(name)) for name in snapshot} == snapshot
    rejected_count = sum(
        row["copies"] for row in collect_records(warehouse.read(TABLES.rejected_facts))
    )
    assert (
        len(snapshot[TABLES.facts]) + rejected_count
        == warehouse.initial[TABLES.facts].count()
    )
