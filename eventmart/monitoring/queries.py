"""Feed monitoring queries on the bronze table of a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.bookings.events import normalize
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.monitoring import anomalies, sketches
from eventmart.sources.dataset import Dataset

MONITORED_KEYS = ("event_id", "booking_id", "flight_number", "departure_airport")
SUMMARY_TABLE = "daily_summaries"


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for each raw event field."""
    return sketches.profile_columns(Dataset(spark, folder).bronze, EVENT_FIELDS)


def approx_distinct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct bookings and events per day, month and overall from stored daily sketches."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    sketches.update_daily_summaries(warehouse, dataset.bronze, SUMMARY_TABLE)
    return sketches.distinct_per_period(warehouse.read(SUMMARY_TABLE))


def approx_ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's median and tail delay between business time and loading."""
    return sketches.ingestion_lag(Dataset(spark, folder).bronze)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the events, bookings, flights and origins that account for about 1% of rows or more."""
    return sketches.find_hot_keys(
        normalize(Dataset(spark, folder).bronze), MONITORED_KEYS
    )


def feed_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for deliveries with anomalous volume, event mix, lateness or rule failures."""
    return anomalies.anomaly_alerts(Dataset(spark, folder).bronze)
