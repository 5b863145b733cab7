"""Joins and measures shared by the star schema reports.

The joins drop fact rows with null or unmatched keys, and duplicate dimension rows fan out the
facts; the data quality checks catch both. No join hints are used: Spark broadcasts a dimension if
its measured size allows, and otherwise shuffles and splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.star import Star
from eventmart.functions.measures import sum_amounts, total

MONTH_COLUMNS = ("year", "month")


def facts_with_dates(star: Star) -> DataFrame:
    """Join the fact table to the date dimension on the departure date key."""
    return star.fact_booking.join(star.dim_date, "date_key")


def facts_with_dimensions(star: Star) -> DataFrame:
    """Join the fact table to the date and flight dimensions."""
    return facts_with_dates(star).join(star.dim_flight, "flight_key")


def booking_totals() -> list[Column]:
    """Return aggregate expressions for bookings, passengers and revenue, each defaulting to 0."""
    return [
        F.count("*").alias("booking_count"),
        total("passenger_count").alias("passenger_count"),
        sum_amounts("amount").alias("revenue"),
    ]
