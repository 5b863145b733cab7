"""Incrementally maintain booking state and the route report from cleaned events.

Both jobs accept either a deduplicated event stream, or the silver change feed with its table name
passed as ``feed``. The state store holds one row per booking, partially aggregated before the
shuffle. A booking's history is read from the feed only when its latest event is retracted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.bookings.changes import is_change_feed, get_net_added_events, weight
from eventmart.bookings.schema import FLIGHT_COLUMNS
from eventmart.bookings.state import BUSINESS_ORDER, with_status
from eventmart.functions.measures import REVENUE_TYPE, mean_amount
from eventmart.operators.joins import skew_join
from eventmart.operators.merge import DELETE_FLAG_COLUMN, exclude_deletes
from eventmart.reports.routes import REPORT_KEY, reported_bookings
from eventmart.session import cached
from eventmart.sources.warehouse import Batch, Warehouse
from eventmart.streaming.runner import StreamRunner

STATE_VALUES = ("flight_number", "departure_date", "passenger_count", "amount")
REPORT_INPUTS = (*FLIGHT_COLUMNS, "departure_date", "passenger_count", "amount")
REPORT_TOTALS = ("active_booking_count", "passenger_count", "booking_revenue_eur")


def start_current_state(
    events: DataFrame,
    warehouse: Warehouse,
    state_table: str,
    runner: StreamRunner,
    feed: str | None = None,
    value_columns: Sequence[str] = STATE_VALUES,
) -> StreamingQuery:
    """Maintain a table of each booking's latest event, ``value_columns`` and event count.

    A correction may revert a booking to an older event, or delete it if no events remain.
    """

    def upsert_batch(states: DataFrame, _: Batch) -> None:
        updates = states.withColumnRenamed("event_id", "current_event_id").select(
            *("booking_id", "current_event_id", "booking_status", "event_timestamp"),
            *(*value_columns, "event_count", DELETE_FLAG_COLUMN),
        )
        warehouse.upsert(state_table, updates, ["booking_id"], deduplicated=True)

    return _start_booking_state_stream(
        events, warehouse, runner, feed, value_columns, upsert_batch
    )


def start_route_report(
    events: DataFrame,
    warehouse: Warehouse,
    state_table: str,
    report_table: str,
    runner: StreamRunner,
    feed: str | None = None,
) -> StreamingQuery:
    """Maintain the route report incrementally by applying deltas for changed bookings.

    ``state_table`` stores each booking's contribution. It is written after the report, so a batch
    that fails between the two writes computes the same deltas on retry. The report's ``_batch``
    column records the last applied batch, which prevents applying those deltas twice.
    """
    key = ["booking_id"]

    def process_batch(states: DataFrame, batch: Batch) -> None:
        batch_tag = f"{batch.writer}#{batch.number}"
        updates = states.select(
            *key, "booking_status", *REPORT_INPUTS, DELETE_FLAG_COLUMN
        )
        new_states = exclude_deletes(updates)
        stored = warehouse.read_or_empty(state_table, new_states.schema, key)
        old_states = stored.join(
            warehouse.by_key(updates.select(key), key), key, "left_semi"
        )
        deltas = _report_deltas(old_states, -1).union(_report_deltas(new_states, +1))
        report = warehouse.read_or_empty(
            report_table, _aggregate_deltas(deltas, batch_tag).schema
        )
        if report.where(F.col("_batch") == batch_tag).isEmpty():
            old_totals = report.select(*deltas.columns)
            warehouse.replace(
                report_table, _aggregate_deltas(old_totals.union(deltas), batch_tag)
            )
        warehouse.upsert(state_table, updates, key, deduplicated=True)

    return _start_booking_state_stream(
        events, warehouse, runner, feed, REPORT_INPUTS, process_batch
    )


def read_route_report(warehouse: Warehouse, report_table: str) -> DataFrame:
    """Read the report written by :func:`start_route_report`, without its ``_batch`` column."""
    return warehouse.read(report_table).drop("_batch")


def _start_booking_state_stream(
    events: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    feed: str | None,
    value_columns: Sequence[str],
    handler: Callable[[DataFrame, Batch], None],
) -> StreamingQuery:
    """Call ``handler`` with the updated state of the bookings affected by each micro-batch."""
    if is_change_feed(events) != bool(feed):
        raise ValueError(
            "Name the feed's table if, and only if, the stream holds changes"
        )
    event = F.struct(*BUSINESS_ORDER, "event_type", *value_columns)
    is_insert = weight(events) > 0
    measures = {
        "latest": F.max(F.when(is_insert, event)),
        "event_count": F.sum(weight(events)),
    }
    if feed:
        measures |= {
            "retracted": F.max(F.when(~is_insert, event)),
            "as_of": F.max("published_at"),
        }

    def apply_retractions(summaries: DataFrame) -> DataFrame:
        is_current = F.expr("retracted IS NULL OR (latest > retracted) IS TRUE")
        stale = summaries.where(~is_current).drop("latest")
        history = skew_join(warehouse.read(feed), stale, ["booking_id"])
        net_events = get_net_added_events(history.where("published_at <= as_of"))
        recomputed = net_events.groupBy("booking_id").agg(F.max(event).alias("latest"))
        return summaries.where(is_current).unionByName(
            stale.join(recomputed, "booking_id", "left")
        )

    def process_batch(summaries: DataFrame, batch: Batch) -> None:
        with cached(apply_retractions(summaries) if feed else summaries) as resolved:
            is_deleted = F.isnull("latest").alias(DELETE_FLAG_COLUMN)
            states = resolved.select(
                "booking_id", "latest.*", "event_count", is_deleted
            )
            handler(with_status(states), batch)

    aggregates = (measure.alias(name) for name, measure in measures.items())
    return runner.for_each_update(
        events.groupBy("booking_id").agg(*aggregates), process_batch
    )


def _report_deltas(bookings: DataFrame, sign: int) -> DataFrame:
    """Return each booking's contribution to the report totals. A negative sign retracts it."""
    measures = F.lit(sign), sign * F.col("passenger_count"), sign * F.col("amount")
    deltas = reported_bookings(bookings).select(*REPORT_KEY, *measures)
    return deltas.toDF(*REPORT_KEY, *REPORT_TOTALS)


def _aggregate_deltas(deltas: DataFrame, batch_tag: str) -> DataFrame:
    """Sum the deltas into report rows tagged with ``batch_tag``.

    Groups with no active bookings are dropped. If all are dropped, the tag is lost too, but such a
    batch contained only retractions, so replaying it still produces an empty report.
    """
    bookings, passengers, revenue = map(F.sum, REPORT_TOTALS)
    report = deltas.groupBy(*REPORT_KEY).agg(
        bookings.alias("active_booking_count"),
        passengers.alias("passenger_count"),
        revenue.cast(REVENUE_TYPE).alias("booking_revenue_eur"),
        mean_amount(revenue.cast(REVENUE_TYPE), bookings).alias(
            "average_booking_value_eur"
        ),
    )
    return report.where("active_booking_count > 0").withColumn(
        "_batch", F.lit(batch_tag)
    )
