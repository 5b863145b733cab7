"""Queries that run each booking transformation on the tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.bookings import events, star, state
from eventmart.sources.dataset import Dataset


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bronze rows with their text fields normalized."""
    return events.normalize(Dataset(spark, folder).bronze)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate normalized bronze rows with comma-separated failed rules and a validity flag."""
    annotated_df = events.EVENT_RULES.annotate(normalize_events(spark, folder))
    return annotated_df.withColumn("failed_rules", F.array_join("failed_rules", ","))


def deduplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid delivery of each event in bronze."""
    return events.clean_events(Dataset(spark, folder).bronze)


def current_booking_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event and status of each booking in silver."""
    return state.get_current_state(Dataset(spark, folder).silver)


def fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact rows for current silver bookings, looking up keys in the stored dimensions."""
    dataset = Dataset(spark, folder)
    bookings = state.get_current_state(dataset.silver)
    return star.build_fact_rows_by_lookup(
        bookings, dataset.table("dim_date"), dataset.table("dim_flight")
    )
