"""Tests for the silver change feed and its downstream streaming consumers."""

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from eventmart.bookings.changes import get_net_added_events
from eventmart.bookings.events import clean_events
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.bookings.state import get_current_state
from eventmart.plans.tables import TABLES
from eventmart.reports.routes import route_performance_of
from eventmart.sources.dataset import Dataset, stream_events
from eventmart.streaming import activity, bookings, cleaning
from eventmart.streaming.chain import (
    STREAMED_COLUMNS,
    live_activity,
    run_streaming_pipeline,
)
from eventmart.streaming.runner import StreamRunner, await_queries
from tests.builders import (
    at_hour,
    write_landing_file,
    make_event,
    make_events_df,
    delete_last_commit,
    outage,
    collect_tuples,
)


def run_change_feed(warehouse, events_df=None, compare_columns=EVENT_FIELDS):
    inbox = f"{warehouse.root}/inbox"
    runner = StreamRunner(f"{warehouse.root}/publishing")
    if events_df is not None:
        events_df.write.parquet(inbox, mode="append")
    bronze = stream_events(warehouse.spark, inbox)
    tables = ("silver", "quarantine", "feed")
    await_queries(
        cleaning.start_change_feed(
            bronze, warehouse, *tables, runner, compared=compare_columns
        )
    )


def test_changes_are_appended_exactly_once_despite_outage(spark, warehouse):
    warehouse.replace("silver", make_events_df(spark, make_event("E1")), ["event_id"])
    redeliveries = (
        make_event("E1", loaded=101),
        make_event("E1", "B2", loaded=102),
        make_event("E1", None, loaded=103),
    )
    with outage("silver"):
        run_change_feed(
            warehouse,
            make_events_df(spark, *redeliveries, make_event("E1", loaded=104)),
        )
    run_change_feed(warehouse, make_events_df(spark, make_event("E1", "B3", loaded=99)))

    assert collect_tuples(
        warehouse.read("feed"), "changed_at", "change_type", "booking_id"
    ) == [
        (at_hour(100), "INSERT", "B1"),
        (at_hour(102), "REPLACE", "B2"),
        (at_hour(102), "RETRACT", "B1"),
        (at_hour(104), "REPLACE", "B1"),
        (at_hour(104), "RETRACT", "B2"),
    ]


def test_change_feed_consumers_match_batch_results(spark, warehouse, awkward_dataset):
    bronze = Dataset(spark, awkward_dataset).bronze
    runner = StreamRunner(f"{warehouse.root}/jobs")
    for bucket in (0, 1):
        run_change_feed(
            warehouse,
            bronze.where(F.pmod(F.hash("*"), F.lit(2)) == bucket),
            STREAMED_COLUMNS,
        )
        feed = warehouse.read_stream("feed")
        await_queries(
            bookings.start_current_state(
                feed, warehouse, "states", runner.branch("a"), "feed"
            ),
            bookings.start_route_report(
                feed, warehouse, "shares", "report", runner.branch("b"), "feed"
            ),
            activity.start_hourly_activity(
                feed, warehouse, "hours", runner.branch("c")
            ),
            activity.start_quick_cancellations(
                feed, warehouse, "alerts", runner.branch("d")
            ),
        )

    silver = clean_events(bronze)
    assert collect_tuples(
        get_net_added_events(warehouse.read("feed"))
    ) == collect_tuples(silver, *STREAMED_COLUMNS)
    assert collect_tuples(warehouse.read("hours")) == collect_tuples(
        activity.hourly_activity(silver)
    )
    expected_report = route_performance_of(get_current_state(silver))
    assert collect_tuples(
        bookings.read_route_report(warehouse, "report")
    ) == collect_tuples(expected_report)

    event_counts = silver.groupBy("booking_id").agg(F.count("*").alias("event_count"))
    expected_states = get_current_state(silver).withColumnRenamed(
        "event_id", "current_event_id"
    )
    states = warehouse.read("states")
    assert collect_tuples(states) == collect_tuples(
        expected_states.join(event_counts, "booking_id"), *states.columns
    )

    expected_alerts = activity.quick_cancellations(silver)
    net_alerts = (
        warehouse.read("alerts")
        .groupBy(expected_alerts.columns)
        .agg(F.sum("weight").alias("weight"))
    )
    assert collect_tuples(net_alerts.where("weight != 0")) == collect_tuples(
        expected_alerts.withColumn("weight", F.lit(1))
    )


def test_streaming_pipeline_does_not_double_count_redelivered_events(
    warehouse, landing, checkpoint
):
    update = make_event("E2", "B1", "UPDATED", hour=1, amount=Decimal(25))
    write_landing_file(
        landing,
        "1.json",
        make_event("E1", "B1"),
        update,
        make_event("E3", "B3", hour=2),
    )
    run_streaming_pipeline(warehouse, str(landing), StreamRunner(checkpoint))
    delete_last_commit(Path(checkpoint))
    corrections = {**update, "booking_id": "B2"}, make_event("E3", "B2", hour=0)
    write_landing_file(
        landing,
        "2.json",
        make_event("E1", "B1"),
        *corrections,
        make_event("E4", currency="USD"),
    )
    run_streaming_pipeline(warehouse, str(landing), StreamRunner(checkpoint))

    states = collect_tuples(
        warehouse.read(TABLES.states), "booking_id", "current_event_id", "event_count"
    )
    assert states == [("B1", "E1", 1), ("B2", "E2", 2)]
    assert collect_tuples(live_activity(warehouse)) == [
        (at_hour(0), "AAA", 2, 0, 0, 20, 1, 10),
        (at_hour(1), "AAA", 0, 1, 0, 0, 1, 25),
    ]
    assert list(warehouse.row_counts(*TABLES.refreshed[:3]).values()) == [7, 3, 1]
