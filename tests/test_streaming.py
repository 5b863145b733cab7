"""Tests that streaming matches batch results despite out-of-order events, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    clean_events,
    get_invalid_events,
    quarantine_rows,
    valid_events,
)
from eventmart.bookings.state import get_current_state
from eventmart.reports.routes import route_performance_of
from eventmart.sources.dataset import Dataset, stream_events
from eventmart.streaming import activity, bookings, cleaning
from eventmart.streaming.runner import StreamRunner, await_queries
from tests.builders import (
    at_hour,
    make_event,
    make_events_df,
    delete_last_commit,
    outage,
    collect_records,
    collect_tuples,
)


class StreamHarness:
    """Appends events to a source directory and restarts a streaming job to process them."""

    def __init__(self, warehouse, job, *tables):
        self.warehouse = warehouse
        self.job = job
        self.tables = tables
        self.inbox = f"{warehouse.root}/inbox"
        self.checkpoint = Path(warehouse.root, "checkpoint")

    def add(self, df):
        df.write.parquet(self.inbox, mode="append")

    def start(self, interval=None):
        stream_df = stream_events(self.warehouse.spark, self.inbox)
        runner = StreamRunner(str(self.checkpoint), interval)
        queries = self.job(stream_df, self.warehouse, *self.tables, runner)
        return queries if isinstance(queries, tuple) else (queries,)

    def run(self):
        await_queries(*self.start())

    def play(self, df):
        """Split the rows into two batches by hash and process both, replaying the first."""
        in_first_batch = F.hash("event_timestamp", "amount", "_source_file") > 0
        self.add(df.where(in_first_batch))
        self.run()
        delete_last_commit(self.checkpoint)
        self.add(df.where(~in_first_batch))
        self.run()


@pytest.fixture
def data(spark, awkward_dataset):
    return Dataset(spark, awkward_dataset)


def test_quality_split_routes_each_row_exactly_once(warehouse, data):
    StreamHarness(warehouse, cleaning.start_quality_split, "valid", "rejected").play(
        data.bronze
    )
    assert collect_tuples(warehouse.read("valid")) == collect_tuples(
        valid_events(data.bronze)
    )
    assert collect_tuples(warehouse.read("rejected")) == collect_tuples(
        get_invalid_events(data.bronze)
    )


def test_silver_upsert_keeps_highest_ranked_delivery_regardless_of_batch_order(
    warehouse, data
):
    StreamHarness(warehouse, cleaning.start_silver_upsert, "silver", "quarantine").play(
        data.bronze
    )
    assert collect_tuples(warehouse.read("silver")) == collect_tuples(
        clean_events(data.bronze)
    )
    assert collect_tuples(warehouse.read("quarantine")) == collect_tuples(
        quarantine_rows(data.bronze)
    )


def test_current_state_accepts_late_events_and_counts_each_once(warehouse, data):
    StreamHarness(warehouse, bookings.start_current_state, "states").play(data.silver)
    counts_df = data.silver.groupBy("booking_id").agg(F.count("*").alias("event_count"))
    current_df = get_current_state(data.silver).withColumnRenamed(
        "event_id", "current_event_id"
    )
    actual_df = warehouse.read("states")
    assert collect_tuples(actual_df) == collect_tuples(
        current_df.join(counts_df, "booking_id"), *actual_df.columns
    )


def test_streaming_route_report_matches_batch_report(warehouse, data):
    StreamHarness(warehouse, bookings.start_route_report, "states", "report").play(
        data.silver
    )
    expected_df = route_performance_of(get_current_state(data.silver))
    assert collect_tuples(
        bookings.read_route_report(warehouse, "report")
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(
    ("change", "expected"),
    [({"flight_number": "ZZ2"}, [("ZZ2", 1)]), ({"kind": "CANCELLED"}, [])],
    ids=["moved", "emptied"],
)
def test_route_report_applies_deltas_once_after_state_write_failure(
    spark, warehouse, change, expected
):
    harness = StreamHarness(warehouse, bookings.start_route_report, "states", "report")
    harness.add(make_events_df(spark, make_event("E1")))
    harness.run()
    harness.add(make_events_df(spark, make_event("E2", hour=1, **change)))
    with outage("states"):
        harness.run()
    harness.run()
    assert (
        collect_tuples(
            warehouse.read("report"), "flight_number", "active_booking_count"
        )
        == expected
    )


def test_route_report_recovers_from_checkpoint_loss(spark, warehouse):
    harness = StreamHarness(warehouse, bookings.start_route_report, "states", "report")
    for n in (1, 2):
        harness.checkpoint = Path(warehouse.root, f"checkpoint-{n}")
        harness.add(make_events_df(spark, make_event(f"E{n}", f"B{n}")))
        harness.run()
    assert collect_tuples(warehouse.read("report"), "active_booking_count") == [(2,)]


def test_hourly_windows_never_drop_late_events(warehouse, data):
    StreamHarness(warehouse, activity.start_hourly_activity, "hours").play(data.silver)
    hourly_df = warehouse.read("hours")
    assert collect_tuples(hourly_df) == collect_tuples(
        activity.hourly_activity(data.silver)
    )
    assert {row["window_start"] for row in collect_records(hourly_df)} == {
        row["event_timestamp"].replace(minute=0, second=0, microsecond=0)
        for row in collect_records(data.silver)
    }


def test_each_quick_cancellation_is_reported_once(warehouse, data):
    StreamHarness(warehouse, activity.start_quick_cancellations, "alerts").play(
        data.silver
    )
    columns = "event_id", "booking_id", "event_timestamp"
    creations = collect_tuples(
        data.silver.where("event_type = 'BOOKING_CREATED'"), *columns
    )
    cancellations = collect_tuples(
        data.silver.where("event_type = 'BOOKING_CANCELLED'"), *columns
    )
    assert collect_tuples(
        warehouse.read("alerts"), "created_event_id", "cancelled_event_id"
    ) == [
        (created_event_id, cancelled_event_id)
        for created_event_id, booking_id, created_at in creations
        for cancelled_event_id, cancelled_booking_id, cancelled_at in cancellations
        if booking_id == cancelled_booking_id
        and created_at <= cancelled_at <= created_at + timedelta(1)
    ]


def test_query_with_trigger_interval_stays_active(spark, warehouse):
    harness = StreamHarness(warehouse, activity.start_hourly_activity, "hours")
    harness.add(make_events_df(spark, make_event("E1")))
    (query,) = harness.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.add(make_events_df(spark, make_event("E2", hour=0.5)))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(warehouse.read("hours")) == [(at_hour(0), "AAA", 2, 0, 0, 20)]
