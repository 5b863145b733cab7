"""End-to-end refresh tests covering multiple deliveries, reruns and outages."""

from datetime import date
from decimal import Decimal

import pytest
from eventmart.plans import stages
from eventmart.plans.incremental import apply_delivery
from eventmart.plans.tables import TABLES
from eventmart.reports.routes import route_performance
from eventmart.sources.dataset import Dataset
from eventmart.streaming.cleaning import start_silver_upsert
from tests.builders import make_event, outage, collect_tuples

JULY_DATE = date(2025, 7, 9)

FIRST_FILE = (
    make_event("E1", "B1"),
    make_event("E2", "B1", "UPDATED", hour=5, amount=Decimal(25)),
    make_event("E3", "B2", flight_number="ZZ2"),
    make_event("E3", "B2", flight_number=" zz2"),
    make_event("E4", "B3", currency="USD"),
    make_event("E5", "B4"),
)
SECOND_FILE = (
    make_event("E2", "B5", "UPDATED", hour=5, amount=Decimal(25)),
    make_event("E6", "B2", "UPDATED", hour=1, departure_date=JULY_DATE),
    make_event("E7", "B2", "CANCELLED", hour=-1),
    make_event("E8", "B4", "CANCELLED", hour=1),
    "a made-up line that is no JSON",
)

# E2 is reassigned to B5, so B1 reverts to E1. B2's late-arriving cancellation predates its update.
FINAL_FACTS = [
    ("B1", "E1", "ACTIVE"),
    ("B2", "E6", "ACTIVE"),
    ("B4", "E8", "CANCELLED"),
    ("B5", "E2", "ACTIVE"),
]
FINAL_COUNTS = (11, 7, 2, 2, 2, 4)


def collect_tables(warehouse, tables=TABLES.refreshed):
    return {table: collect_tuples(warehouse.read(table)) for table in tables}


def facts(warehouse):
    return collect_tuples(
        warehouse.read(TABLES.facts), "booking_id", "current_event_id", "booking_status"
    )


def test_facts_are_not_written_when_dimension_write_fails(spark, awkward_dataset):
    warehouse = Dataset(spark, awkward_dataset).sandbox(TABLES.silver)
    with outage(TABLES.flights):
        stages.build_gold(warehouse, TABLES.silver, *TABLES.star)
    assert not warehouse.exists(TABLES.facts)


def test_apply_delivery_is_idempotent_and_matches_full_refresh(spark, awkward_dataset):
    data = Dataset(spark, awkward_dataset)
    full_refresh = data.sandbox(TABLES.bronze, TABLES.silver)
    incremental = data.sandbox(TABLES.silver)
    for warehouse in (full_refresh, incremental):
        stages.build_gold(warehouse, TABLES.silver, *TABLES.star)
    stages.build_silver(full_refresh, TABLES.bronze, TABLES.silver, TABLES.quarantine)
    stages.build_gold(full_refresh, TABLES.silver, *TABLES.star)
    expected = collect_tables(full_refresh, TABLES.refreshed[1:])

    for _ in range(2):
        apply_delivery(incremental, data.bronze)
        assert collect_tables(incremental, expected) == expected
