"""Streaming booking activity: hourly event counts and alerts on quick cancellations.

Both jobs accept either deduplicated events or the silver change feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.bookings.changes import is_change_feed, weight
from eventmart.bookings.schema import BOOKING_UPDATED
from eventmart.bookings.state import is_cancellation, is_creation
from eventmart.functions.dates import MICROS_PER_HOUR, micros_between
from eventmart.functions.measures import sum_amounts, total
from eventmart.operators.merge import DELETE_FLAG_COLUMN
from eventmart.sources.warehouse import Batch, Warehouse
from eventmart.streaming.runner import StreamRunner

ACTIVITY_KEY = ("window_start", "departure_airport")

# Number of salt buckets for the creation events of one booking and time bucket. Every
# cancellation is replicated once per salt bucket.
CREATION_SALT_BUCKETS = 4


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events of each type per UTC hour of business time and origin, for a stream or a table."""

    def weighted_when(condition: Column, value: Column | int = 1) -> Column:
        return F.when(condition, weight(events) * value)

    counts = events.groupBy(
        F.window("event_timestamp", "1 hour"), "departure_airport"
    ).agg(
        total(weighted_when(is_creation())).alias("created_count"),
        total(weighted_when(F.col("event_type") == BOOKING_UPDATED)).alias(
            "updated_count"
        ),
        total(weighted_when(is_cancellation())).alias("cancelled_count"),
        sum_amounts(weighted_when(is_creation(), F.col("amount"))).alias(
            "created_amount"
        ),
    )
    return counts.select(
        F.col("window.start").alias("window_start"), *counts.columns[1:]
    )


def start_hourly_activity(
    events: DataFrame, warehouse: Warehouse, activity_table: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that upserts :func:`hourly_activity` into ``activity_table``.

    There is no watermark, so late events and producer clock skew never cause dropped counts. State
    grows with hours and airports, not with events. Windows emptied by corrections are deleted.
    """

    def upsert_batch(hourly_counts: DataFrame, _: Batch) -> None:
        is_empty = F.expr(
            "created_count = 0 AND updated_count = 0 AND cancelled_count = 0"
        )
        updates = hourly_counts.withColumn(DELETE_FLAG_COLUMN, is_empty)
        warehouse.upsert(activity_table, updates, ACTIVITY_KEY, deduplicated=True)

    return runner.for_each_update(hourly_activity(events), upsert_batch)


def quick_cancellations(
    events: DataFrame, within_hours: int = 24, salt_buckets: int = CREATION_SALT_BUCKETS
) -> DataFrame:
    """Join each creation to its booking's cancellations in the following ``within_hours``.

    Supports batch and streaming input. Event time is split into buckets of that length, so a
    cancellation only needs to match its own bucket and the previous one. The join key includes the
    time bucket and a salt, which distributes a skewed booking across tasks and state entries.

    For change feed input, alerts have a ``weight``: -1 retracts a matching alert after a correction.
    """
    pair_weight = F.col("created_weight") * F.col("cancelled_weight")
    weight_columns = [pair_weight.alias("weight")] if is_change_feed(events) else []
    time_bucket = F.floor(F.unix_seconds("event_timestamp") / (within_hours * 3_600))
    created = events.where(is_creation()).select(
        "booking_id",
        time_bucket.alias("period"),
        F.pmod(F.hash("event_id"), F.lit(salt_buckets)).alias("lane"),
        F.col("event_id").alias("created_event_id"),
        F.col("event_timestamp").alias("created_at"),
        weight(events).alias("created_weight"),
        "amount",
        "booking_channel",
    )
    cancelled = events.where(is_cancellation()).select(
        "booking_id",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("period"),
        F.col("event_id").alias("cancelled_event_id"),
        F.col("event_timestamp").alias("cancelled_at"),
        weight(events).alias("cancelled_weight"),
    )
    salted_cancelled = cancelled.withColumn(
        "lane", F.explode(F.lit(list(range(salt_buckets))))
    )
    delay = micros_between("created_at", "cancelled_at")
    pairs = created.join(salted_cancelled, ["booking_id", "period", "lane"])
    return pairs.where(delay.between(0, within_hours * MICROS_PER_HOUR)).select(
        "created_event_id",
        "cancelled_event_id",
        "booking_id",
        "created_at",
        "cancelled_at",
        "amount",
        "booking_channel",
        *weight_columns,
    )


def start_quick_cancellations(
    events: DataFrame,
    warehouse: Warehouse,
    alert_table: str,
    runner: StreamRunner,
    within_hours: int = 24,
    salt_buckets: int = CREATION_SALT_BUCKETS,
) -> StreamingQuery:
    """Append each :func:`quick_cancellations` alert exactly once, as soon as both events arrive.

    Events may arrive out of order and arbitrarily late, so the join state is never evicted.
    ``within_hours`` and ``salt_buckets`` must not change for the lifetime of a checkpoint.
    """
    return runner.append(
        quick_cancellations(events, within_hours, salt_buckets), warehouse, alert_table
    )
