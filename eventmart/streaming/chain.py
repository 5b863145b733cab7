"""End-to-end streaming pipeline from the landing folder to hourly activity and booking state.

    landing files -> bronze -> silver, quarantine and the change feed -> activity, states

Each stage streams from the previous stage's output table and has its own checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.bookings.events import EVENT_RULES
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.bookings.star import is_active
from eventmart.functions.measures import REVENUE_TYPE, sum_amounts, zero_if_null
from eventmart.operators.rules import RuleSet
from eventmart.plans.stages import get_event_schema
from eventmart.plans.tables import TABLES, TableNames
from eventmart.sources.landing import stream_landing, with_arrival_time, with_load_time
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.activity import ACTIVITY_KEY, start_hourly_activity
from eventmart.streaming.bookings import STATE_VALUES, start_current_state
from eventmart.streaming.cleaning import start_change_feed
from eventmart.streaming.runner import StreamRunner, await_queries

# Ingestion time breaks ties between a booking's events, so even an unchanged redelivery is treated
# as a correction here. Its retraction and insertion cancel out.
STREAMED_COLUMNS = (*EVENT_FIELDS, "_ingested_at")


def run_streaming_pipeline(
    warehouse: Warehouse,
    landing_path: str,
    runner: StreamRunner,
    tables: TableNames = TABLES,
    rules: RuleSet = EVENT_RULES,
    arrivals: DataFrame | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run all stages concurrently if the runner has an interval, otherwise each to completion.

    With ``arrivals`` (``source_file``, ``landed_at``), each record's ingestion time is its file's
    arrival time. This makes a backfill deterministic regardless of how it is batched.
    """
    queries: list[StreamingQuery] = []

    def run_stage(query: StreamingQuery) -> None:
        queries.append(query)
        if not runner.interval:
            await_queries(query)

    event_schema = get_event_schema(warehouse, tables.bronze)
    records = stream_landing(
        warehouse.spark, landing_path, files_per_batch, event_schema
    )
    records = (
        with_load_time(records)
        if arrivals is None
        else with_arrival_time(records, arrivals)
    )
    sink_tables = tables.silver, tables.quarantine, tables.changes
    value_columns = (*STATE_VALUES, "departure_airport")
    try:
        run_stage(runner.append(records, warehouse, tables.bronze, ["_ingestion_date"]))
        bronze = warehouse.read_stream(tables.bronze)
        feed_runner = runner.branch("changes")
        run_stage(
            start_change_feed(
                bronze, warehouse, *sink_tables, feed_runner, rules, STREAMED_COLUMNS
            )
        )
        feed = warehouse.read_stream(tables.changes)
        state_runner = runner.branch("states")
        activity_runner = runner.branch("hours")
        queries.append(
            start_hourly_activity(feed, warehouse, tables.activity, activity_runner)
        )
        run_stage(
            start_current_state(
                feed,
                warehouse,
                tables.states,
                state_runner,
                tables.changes,
                value_columns,
            )
        )
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def live_activity(warehouse: Warehouse, tables: TableNames = TABLES) -> DataFrame:
    """Return hourly activity with active booking counts and amounts, by latest-event hour."""
    hour = F.window("event_timestamp", "1 hour")["start"]
    active = (
        warehouse.read(tables.states)
        .where(is_active())
        .withColumn("window_start", hour)
    )
    active_totals = active.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("active_bookings"),
        sum_amounts("amount").alias("active_amount"),
    )
    joined = warehouse.read(tables.activity).join(
        active_totals, list(ACTIVITY_KEY), "left"
    )
    return joined.withColumns(
        {
            "active_bookings": zero_if_null("active_bookings"),
            "active_amount": zero_if_null("active_amount").cast(REVENUE_TYPE),
        }
    )
