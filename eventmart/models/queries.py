"""Queries that train and apply each model on the silver table of a dataset folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.models import amount, cancellation, demand, segments
from eventmart.sources.dataset import Dataset

# Default training cutoffs. Later data is held out, so accuracy can be evaluated from the results.
TRAIN_BEFORE = datetime(2025, 5, 1, tzinfo=UTC)
FORECAST_FROM = date(2025, 6, 1)


def cancellation_risk_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each booking's 30-day cancellation probability and actual outcome."""
    return cancellation.cancellation_risk(Dataset(spark, folder).silver, train_before)


def booking_amount_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each booking's expected and actual amount."""
    return amount.expected_amounts(Dataset(spark, folder).silver, train_before)


def route_demand_forecast(
    spark: SparkSession, folder: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual new bookings per route and day over a two-week horizon."""
    return demand.demand_forecast(Dataset(spark, folder).silver, first_day)


def booking_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each booking to one of five segments by lead time, party size and fare."""
    return segments.booking_segments(Dataset(spark, folder).silver)
