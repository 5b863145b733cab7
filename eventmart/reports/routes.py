"""Route and flight performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.schema import ACTIVE, CANCELLED
from eventmart.bookings.star import Star, is_active
from eventmart.bookings.state import route
from eventmart.functions.measures import (
    REVENUE_TYPE,
    mean_amount,
    sum_amounts,
    safe_divide,
    total,
)
from eventmart.reports.facts import MONTH_COLUMNS, booking_totals, facts_with_dimensions

REPORT_KEY = (*MONTH_COLUMNS, "route", "flight_number")


def route_performance(star: Star) -> DataFrame:
    """Aggregate active bookings by departure month, route and flight.

    Returns booking count, passenger count, revenue and average booking value, sorted by month and
    then by revenue descending.
    """
    return _aggregate_performance(facts_with_dimensions(star).where(is_active()))


def route_performance_of(bookings: DataFrame) -> DataFrame:
    """Compute :func:`route_performance` from current bookings without building the star schema."""
    return _aggregate_performance(reported_bookings(bookings))


def with_route_and_month(events: DataFrame) -> DataFrame:
    """Add the ``route`` column and the departure ``year`` and ``month`` columns."""
    departure_date = F.col("departure_date")
    return events.withColumns(
        {
            "year": F.year(departure_date),
            "month": F.month(departure_date),
            "route": route(),
        }
    )


def reported_bookings(bookings: DataFrame) -> DataFrame:
    """Filter to active bookings with a flight number and add the report's grouping columns."""
    return with_route_and_month(
        bookings.where(is_active() & F.isnotnull("flight_number"))
    )


def _aggregate_performance(bookings: DataFrame) -> DataFrame:
    report = bookings.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("active_booking_count"),
        F.sum("passenger_count").alias("passenger_count"),
        F.sum("amount").cast(REVENUE_TYPE).alias("booking_revenue_eur"),
        mean_amount(F.sum("amount"), F.count("amount")).alias(
            "average_booking_value_eur"
        ),
    )
    return report.orderBy(
        *MONTH_COLUMNS, F.desc("booking_revenue_eur"), "route", "flight_number"
    )


def route_cancellations(star: Star) -> DataFrame:
    """Compute the cancellation rate and cancelled passengers and revenue by month and route."""
    is_cancelled = F.col("booking_status") == CANCELLED
    facts = facts_with_dimensions(star).where(
        F.col("booking_status").isin(ACTIVE, CANCELLED)
    )
    return facts.groupBy(*MONTH_COLUMNS, "route").agg(
        F.count("*").alias("booking_count"),
        F.count_if(is_cancelled).alias("cancelled_count"),
        safe_divide(F.count_if(is_cancelled), F.count("*")).alias("cancellation_rate"),
        total(F.when(is_cancelled, F.col("passenger_count"))).alias(
            "cancelled_passengers"
        ),
        sum_amounts(F.when(is_cancelled, F.col("amount"))).alias("cancelled_revenue"),
    )


def top_routes(star: Star, top_n: int = 10) -> DataFrame:
    """Return each month's top routes by active revenue, with previous-month revenue and rank."""
    facts = (
        facts_with_dimensions(star)
        .where(is_active())
        .dropna(subset=[*MONTH_COLUMNS, "route"])
    )
    revenues = facts.groupBy(*MONTH_COLUMNS, "route").agg(
        sum_amounts("amount").alias("revenue")
    )
    rank_window = Window.partitionBy(*MONTH_COLUMNS).orderBy(F.desc("revenue"), "route")
    ranked = revenues.withColumn("revenue_rank", F.row_number().over(rank_window))

    year, month = (F.col(name).cast("bigint") for name in MONTH_COLUMNS)
    prev_december = F.array(year - 1, F.lit(12))
    prev_month = F.when(month == 1, prev_december).otherwise(F.array(year, month - 1))
    top_ranked = ranked.where(F.col("revenue_rank") <= top_n).withColumn(
        "compared", prev_month
    )
    prev_ranks = ranked.select(
        F.array(year, month).alias("compared"),
        "route",
        F.col("revenue").alias("previous_revenue"),
        F.col("revenue_rank").alias("previous_rank"),
    )
    return top_ranked.join(prev_ranks, ["compared", "route"], "left").select(
        *MONTH_COLUMNS,
        "revenue_rank",
        "route",
        "revenue",
        "previous_revenue",
        "previous_rank"
    )


def departure_load(star: Star) -> DataFrame:
    """Aggregate active bookings, passengers and revenue by departure date, flight and route."""
    facts = facts_with_dimensions(star).where(is_active())
    departures = facts.groupBy("departure_date", "flight_number", "route").agg(
        *booking_totals()
    )
    passengers = F.col("passenger_count")
    revenue_per_passenger = F.when(
        passengers > 0, safe_divide(F.col("revenue"), passengers)
    )
    return departures.withColumn("revenue_per_passenger", revenue_per_passenger)
