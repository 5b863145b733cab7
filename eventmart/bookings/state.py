"""Derive current, initial, point-in-time and historical booking state from clean events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.events import get_delivery_sort_columns
from eventmart.bookings.schema import (
    ACTIVE,
    AIRPORT_COLUMNS,
    BOOKING_CANCELLED,
    BOOKING_CREATED,
    CANCELLED,
    FLIGHT_COLUMNS,
)
from eventmart.functions.dates import micros_between, utc_date
from eventmart.operators.history import EarlierTotal, History, Next, Previous
from eventmart.operators.joins import join_summaries, semi_join
from eventmart.operators.latest import earliest_per_key, latest_per_key

# Sort columns for a booking's events. Event time comes first; IDs sort lexicographically.
BUSINESS_ORDER = ("event_timestamp", "_ingested_at", "event_id")

# A change in any of these columns starts a new version of a booking.
VERSIONED_COLUMNS = (
    "booking_status",
    *FLIGHT_COLUMNS,
    "departure_date",
    "passenger_count",
    "amount",
)


def is_creation() -> Column:
    """Return whether an event creates its booking."""
    return F.col("event_type") == BOOKING_CREATED


def is_cancellation() -> Column:
    """Return whether an event cancels its booking."""
    return F.col("event_type") == BOOKING_CANCELLED


def route() -> Column:
    """Return the origin and destination airports, separated by a hyphen."""
    return F.concat_ws("-", *AIRPORT_COLUMNS)


def lead_days() -> Column:
    """Return the days from the UTC event date to departure, negative for a past departure."""
    return F.datediff("departure_date", utc_date("event_timestamp"))


def with_status(events: DataFrame) -> DataFrame:
    """Add the ``booking_status`` that results from each event."""
    status = F.when(is_cancellation(), CANCELLED).otherwise(ACTIVE)
    return events.withColumn("booking_status", status)


def get_current_state(events: DataFrame) -> DataFrame:
    """Each booking's latest event by business time, with its status.

    An older event never wins, however late it arrived. There is no lifecycle: a booking needs no
    creation, and an update after a cancellation makes it active again.
    """
    return with_status(latest_per_key(events, ["booking_id"], BUSINESS_ORDER))


def get_current_state_for_bookings(
    booking_ids: DataFrame, events: DataFrame
) -> DataFrame:
    """Return :func:`get_current_state` for a DataFrame of distinct ``booking_id`` values."""
    return get_current_state(semi_join(events, booking_ids, ["booking_id"]))


def get_active_bookings(events: DataFrame) -> DataFrame:
    """Return the current state of the bookings that are not cancelled."""
    return get_current_state(events).where(~is_cancellation())


def compare_booking_states(
    deliveries: DataFrame,
    seen: Column,
    fields: Sequence[str],
    counted: Column | None = None,
) -> DataFrame:
    """Compute each booking's current state from all valid deliveries and from the ``seen`` subset.

    The results are the structs ``of_all`` and ``of_seen`` with the given ``fields``, null if the
    booking is missing from that view. Each view is deduplicated independently, then filtered by
    the optional ``counted`` predicate before the latest event is selected.

    Most rows belong to both views. They are tagged rather than duplicated, so they shuffle once.
    """
    delivery = F.struct(*get_delivery_sort_columns(deliveries.columns))
    is_seen = seen.eqNullSafe(True)
    latest_deliveries = deliveries.groupBy("event_id").agg(
        F.max(F.when(is_seen, delivery)).alias("seen"),
        F.max(F.when(~is_seen, delivery)).alias("unseen"),
    )

    def tag_event(column: str, view: str) -> Column:
        return F.struct(F.col(column).alias("event"), F.lit(view).alias("view"))

    is_latest_unseen = F.isnull("seen") | (F.col("unseen") > F.col("seen"))
    per_view_events = F.array(tag_event("unseen", "all"), tag_event("seen", "seen"))
    tagged_events = F.when(is_latest_unseen, per_view_events).otherwise(
        F.array(tag_event("seen", "both"))
    )
    events = (
        latest_deliveries.select("event_id", F.inline(tagged_events))
        .where(F.isnotnull("event"))
        .select("event_id", "event.*", "view")
        .where(F.lit(True) if counted is None else counted)
    )

    state = F.struct(F.struct(*BUSINESS_ORDER), F.struct(*fields).alias("fields"))
    latest = {
        view: F.max(F.when(F.col("view") == view, state))
        for view in ("both", "all", "seen")
    }
    return events.groupBy("booking_id").agg(
        F.greatest(latest["both"], latest["all"])["fields"].alias("of_all"),
        F.greatest(latest["both"], latest["seen"])["fields"].alias("of_seen"),
    )


def get_first_creations(events: DataFrame) -> DataFrame:
    """Return each booking's first creation event, omitting bookings without one."""
    return earliest_per_key(events.where(is_creation()), ["booking_id"], BUSINESS_ORDER)


def get_creations_with_cancellation(events: DataFrame) -> DataFrame:
    """Return each booking's first creation event with its time to cancellation.

    ``cancelled_after`` is the number of microseconds to the first cancellation at or after the
    creation, or null if there is none.
    """
    summaries = events.groupBy("booking_id").agg(
        F.min(F.when(is_creation(), F.col("event_timestamp"))).alias("opened_at"),
        F.count_if(is_cancellation()).alias("cancellations"),
    )
    cancelled_bookings = summaries.where("opened_at IS NOT NULL AND cancellations > 0")
    cancellations = events.where(is_cancellation()).select(
        "booking_id", "event_timestamp"
    )
    delays = (
        join_summaries(cancellations, cancelled_bookings, "booking_id", "cancellations")
        .where("event_timestamp >= opened_at")
        .groupBy("booking_id")
        .agg(
            F.min(micros_between("opened_at", "event_timestamp")).alias(
                "cancelled_after"
            )
        )
    )
    return get_first_creations(events).join(delays, "booking_id", "left")


def build_event_history(events: DataFrame) -> History:
    """Build each booking's history in event-time order, for lag and lead comparisons."""
    return History.of(events, "booking_id", BUSINESS_ORDER)


def get_state_as_of(events: DataFrame, cutoff_dates: Sequence[date]) -> DataFrame:
    """Return each booking's state at 00:00 UTC on each cutoff date (``as_of_date``).

    To avoid duplicating events per cutoff, they are bucketed into the periods between cutoffs. The
    latest event of a period is forward-filled until the booking's next period with an event.
    """
    cutoffs = F.lit(sorted(set(cutoff_dates))).cast("array<date>")
    event_date = utc_date("event_timestamp")
    period = sum(
        ((event_date >= cutoff).cast("int") for cutoff in set(cutoff_dates)), F.lit(0)
    )
    bucketed_events = events.withColumn("_period", period).where(
        event_date < F.array_max(cutoffs)
    )
    latest_per_period = latest_per_key(
        bucketed_events, ["booking_id", "_period"], BUSINESS_ORDER
    )

    window = Window.partitionBy("booking_id").orderBy("_period")
    next_period = F.coalesce(F.lead("_period").over(window), F.size(cutoffs))
    as_of_dates = F.slice(
        cutoffs, F.col("_period") + 1, F.col("_next_period") - F.col("_period")
    )
    states = with_status(latest_per_period).withColumn("_next_period", next_period)
    return states.select(
        F.explode(as_of_dates).alias("as_of_date"), *events.columns, "booking_status"
    )


def build_booking_versions(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 booking history, with versions numbered from 1 and validity intervals.

    An event that leaves the state unchanged adds no version; reverting to an earlier state does.
    """
    state = F.struct(*VERSIONED_COLUMNS)
    state_changes = (
        build_event_history(with_status(events))
        .with_columns(state_before=Previous(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .with_columns(
            earlier=EarlierTotal(F.lit(1)), valid_to=Next(F.col("event_timestamp"))
        )
    )
    return state_changes.rows().select(
        "booking_id",
        (F.col("earlier") + 1).alias("version"),
        "event_id",
        *VERSIONED_COLUMNS,
        F.col("event_timestamp").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
