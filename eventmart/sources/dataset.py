"""Batch and streaming readers for Parquet exports of the tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmart.bookings import schema
from eventmart.bookings.star import Star
from eventmart.session import new_run_folder
from eventmart.sources.landing import MAX_FILE_AGE_OPTIONS
from eventmart.sources.parquet import ParquetWarehouse

DECLARED_SCHEMAS = {
    "landing_lines": schema.LANDING_LINE_SCHEMA,
    "bronze_events": schema.STORED_EVENT_SCHEMA,
    "silver_events": schema.STORED_EVENT_SCHEMA,
    "dim_date": schema.DIM_DATE_SCHEMA,
    "dim_flight": schema.DIM_FLIGHT_SCHEMA,
    "fact_booking": schema.FACT_BOOKING_SCHEMA,
}


def stream_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream bronze or silver events from a directory of Parquet files."""
    reader = spark.readStream.schema(schema.STORED_EVENT_SCHEMA).options(
        **MAX_FILE_AGE_OPTIONS
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``, each stored as ``<table name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, applying the declared schema for booking tables."""
        reader = self.spark.read
        if name in DECLARED_SCHEMAS:
            reader = reader.schema(DECLARED_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")

    @property
    def bronze(self) -> DataFrame:
        return self.table("bronze_events")

    @property
    def silver(self) -> DataFrame:
        return self.table("silver_events")

    @property
    def star(self) -> Star:
        return Star(*map(self.table, Star._fields))

    def sandbox(self, *tables: str) -> ParquetWarehouse:
        """Create a warehouse in the shared directory, seeded with the given dataset tables.

        Jobs can write to it without modifying the dataset.
        """
        seed_tables = {name: self.table(name) for name in tables}
        return ParquetWarehouse(self.spark, new_run_folder(self.spark), seed_tables)
