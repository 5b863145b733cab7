"""Entry points that run each report on the tables in a dataset folder."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.bookings.events import clean_events
from eventmart.bookings.state import get_current_state, get_state_as_of
from eventmart.reports import airports, behaviour, revenue, routes
from eventmart.sources.dataset import Dataset

# Default accounting periods: the month-end closes of H1 2025, and Q3 2025, which was reported
# one day after it ended.
MONTH_CLOSES = tuple(date(2025, month, 1) for month in range(2, 8))
QUARTER_END = datetime(2025, 10, 1, tzinfo=UTC)
QUARTER_REPORTED_AT = datetime(2025, 10, 2, tzinfo=UTC)


def route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings, passengers and revenue by month, route and flight from the star schema."""
    return routes.route_performance(Dataset(spark, folder).star)


def route_performance_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Compute route performance from bronze in one query plan, without intermediate tables."""
    return routes.route_performance_of(
        get_current_state(clean_events(Dataset(spark, folder).bronze))
    )


def route_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cancellation rate and lost revenue by month and route."""
    return routes.route_cancellations(Dataset(spark, folder).star)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten routes by revenue, with a month-over-month comparison."""
    return routes.top_routes(Dataset(spark, folder).star)


def departure_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return passengers and revenue per flight and departure date."""
    return routes.departure_load(Dataset(spark, folder).star)


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales channel's share of monthly revenue."""
    return revenue.channel_mix(Dataset(spark, folder).star)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking totals at every level of the calendar hierarchy."""
    return revenue.revenue_rollup(Dataset(spark, folder).star)


def daily_revenue_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return new, changed and cancelled revenue per day, with the running balance."""
    return revenue.daily_revenue_movement(Dataset(spark, folder).silver)


def revenue_restatement(
    spark: SparkSession,
    folder: str,
    period_end: datetime = QUARTER_END,
    reported_at: datetime = QUARTER_REPORTED_AT,
) -> DataFrame:
    """Return the effect of late-arriving events and corrections on reported period-end revenue."""
    return revenue.revenue_restatement(
        Dataset(spark, folder).bronze, period_end, reported_at
    )


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active bookings priced far from their route's median fare."""
    return revenue.amount_outliers(Dataset(spark, folder).silver)


def booking_state_as_of(
    spark: SparkSession, folder: str, as_of_dates: Sequence[date] = MONTH_CLOSES
) -> DataFrame:
    """Return every booking's state at the start of each day in ``as_of_dates``."""
    return get_state_as_of(Dataset(spark, folder).silver, as_of_dates).select(
        "as_of_date",
        "booking_id",
        "event_id",
        "booking_status",
        "flight_number",
        "departure_date",
        "passenger_count",
        "amount",
    )


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking totals by days before departure, per route and month."""
    return behaviour.booking_curve(Dataset(spark, folder).silver)


def booking_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking lead time statistics by origin and channel."""
    return behaviour.booking_lead_times(Dataset(spark, folder).silver)


def rebooking_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rebookings between routes, flights and dates."""
    return behaviour.rebooking_flows(Dataset(spark, folder).silver)


def cancellation_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative cancellation rate after 1 to 12 weeks, by creation week."""
    return behaviour.cancellation_cohorts(Dataset(spark, folder).silver)


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count departing and arriving passengers per airport and month."""
    return airports.airport_traffic(Dataset(spark, folder).star)


def airport_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum number of legs between each pair of connected airports."""
    return airports.airport_reachability(Dataset(spark, folder).silver)


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airport's PageRank score in the passenger flow network."""
    return airports.airport_hub_rank(Dataset(spark, folder).silver)
