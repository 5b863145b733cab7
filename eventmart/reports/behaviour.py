"""Booking, rebooking and cancellation reports built on the event history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.bookings import state
from eventmart.functions.dates import MICROS_PER_HOUR, utc_date, week_start
from eventmart.functions.measures import sum_amounts, safe_divide
from eventmart.operators.history import Next, Previous
from eventmart.operators.quantiles import exact_quantiles
from eventmart.reports.facts import MONTH_COLUMNS, booking_totals
from eventmart.reports.routes import with_route_and_month

CURVE_DAYS = (90, 60, 30, 14, 7, 0)
MICROS_PER_WEEK = 168 * MICROS_PER_HOUR


def booking_curve(
    events: DataFrame, days_before: Sequence[int] = CURVE_DAYS
) -> DataFrame:
    """Return active booking totals as of ``days_before`` days to departure, per route and month.

    An event counts if it was its booking's current state at the end of the snapshot date (UTC).
    That date is relative to the event's own departure date, so a rebooked booking may count
    towards several departures.
    """
    event_date = utc_date("event_timestamp")
    intervals = (
        state.build_event_history(events)
        .with_columns(replaced_on=Next(event_date))
        .rows()
    )
    snapshot_date = F.date_sub("departure_date", "days_before")
    not_superseded = F.isnull("replaced_on") | (snapshot_date < F.col("replaced_on"))
    active_bookings = (
        with_route_and_month(intervals.where(~state.is_cancellation()))
        .withColumn("days_before", F.explode(F.lit(list(days_before))))
        .where((event_date <= snapshot_date) & not_superseded)
    )
    return active_bookings.groupBy("route", *MONTH_COLUMNS, "days_before").agg(
        *booking_totals()
    )


def booking_lead_times(events: DataFrame) -> DataFrame:
    """Return the mean, median and p90 days from creation to departure, by origin and channel."""
    group_columns = ["departure_airport", "booking_channel"]
    lead_times = state.get_first_creations(events).select(
        *group_columns, state.lead_days().alias("lead")
    )
    summary = exact_quantiles(
        lead_times, group_columns, "lead", {"median_days": 50, "p90_days": 90}
    )
    return summary.select(
        *group_columns,
        F.col("value_count").alias("booking_count"),
        safe_divide(F.col("value_sum"), F.col("value_count")).alias("mean_days"),
        "median_days",
        "p90_days",
    )


def rebooking_flows(events: DataFrame) -> DataFrame:
    """Aggregate route, flight or date changes to active bookings, by previous and new route."""
    trip = F.struct(state.route().alias("route"), "flight_number", "departure_date")
    active_state = F.when(
        ~state.is_cancellation(), F.struct(trip.alias("trip"), "amount")
    )
    transitions = (
        state.build_event_history(events)
        .with_columns(before=Previous(active_state))
        .rows()
    )
    before, after = F.col("before"), F.col("after")
    rebookings = transitions.withColumn("after", active_state).where(
        before.trip != after.trip
    )
    return rebookings.groupBy(
        before.trip.route.alias("from_route"), after.trip.route.alias("to_route")
    ).agg(
        F.count("*").alias("rebooking_count"),
        F.count_distinct("booking_id").alias("booking_count"),
        F.count_if(before.trip.departure_date != after.trip.departure_date).alias(
            "date_changes"
        ),
        sum_amounts(after.amount - before.amount).alias("amount_change"),
    )


def cancellation_cohorts(events: DataFrame, weeks: int = 12) -> DataFrame:
    """Return the cumulative cancellation rate after 1 to ``weeks`` weeks, by creation week."""
    cohort_week = week_start(utc_date("event_timestamp")).alias("cohort_week")
    cancelled_by_week = [
        F.count_if(F.col("cancelled_after") < week * MICROS_PER_WEEK)
        for week in range(1, weeks + 1)
    ]
    cohorts = (
        state.get_creations_with_cancellation(events)
        .groupBy(cohort_week)
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*cancelled_by_week).alias("by_week"),
        )
        .select("*", F.posexplode("by_week").alias("position", "cancelled_count"))
    )
    return cohorts.select(
        "cohort_week",
        (F.col("position") + 1).alias("weeks_after"),
        "cohort_size",
        "cancelled_count",
        safe_divide(F.col("cancelled_count"), F.col("cohort_size")).alias(
            "cancelled_share"
        ),
    )
