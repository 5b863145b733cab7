"""Append-only change feed of the silver table for downstream jobs.

An event's first version is an INSERT. A correction emits a RETRACT of the previous version and a
REPLACE with the new one. Summing the rows, with each RETRACT weighted -1, reproduces silver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.events import get_delivery_sort_columns
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.operators.latest import latest_per_key

INSERT = "INSERT"
RETRACT = "RETRACT"
REPLACE = "REPLACE"


def deduplicate_per_load(valid_events: DataFrame) -> DataFrame:
    """Return the latest delivery of each event within each load."""
    return latest_per_key(
        valid_events,
        ["event_id", "_ingested_at"],
        get_delivery_sort_columns(valid_events.columns),
    )


def event_changes(
    versions: DataFrame,
    existing_events: DataFrame,
    compare_columns: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Return per-load changes from applying :func:`deduplicate_per_load` output to ``existing_events``.

    Rows have the silver columns, ``change_type``, and the ingestion time as ``changed_at``. Versions
    superseded by the existing row, or equal to their predecessor on ``compare_columns``, emit no
    changes. Each window partition holds at most one row per load, regardless of redeliveries.
    """
    delivery = F.struct(*get_delivery_sort_columns(versions.columns))
    load_window = Window.partitionBy("event_id").orderBy("new._ingested_at")
    transitions = (
        versions.select("event_id", delivery.alias("new"))
        .join(
            existing_events.select("event_id", delivery.alias("stored")),
            "event_id",
            "left",
        )
        .where("stored IS NULL OR new > stored")
        .withColumn("old", F.coalesce(F.lag("new").over(load_window), "stored"))
    )

    def build_change(version_column: str, change_type: str) -> Column:
        return F.struct(
            F.col(version_column).alias("version"),
            F.lit(change_type).alias("change_type"),
        )

    def get_payload(version_column: str) -> Column:
        return F.struct(
            *(
                F.col(version_column)[name]
                for name in compare_columns
                if name != "event_id"
            )
        )

    change_rows = F.when(F.isnull("old"), F.array(build_change("new", INSERT))).when(
        get_payload("old") != get_payload("new"),
        F.array(build_change("old", RETRACT), build_change("new", REPLACE)),
    )
    changed_at = F.col("new._ingested_at").alias("changed_at")
    changes = transitions.select("event_id", F.inline(change_rows), changed_at)
    return changes.select("*", "version.*").select(
        *versions.columns, "change_type", "changed_at"
    )


def is_change_feed(events: DataFrame) -> bool:
    return "change_type" in events.columns


def weight(events: DataFrame) -> Column:
    """Return the row weight: -1 for a retraction, and 1 for any other change or a plain event."""
    if not is_change_feed(events):
        return F.lit(1)
    return F.when(F.col("change_type") == RETRACT, -1).otherwise(1)


def get_net_added_events(changes: DataFrame) -> DataFrame:
    """Return event versions that were added and not retracted, with their ``_ingested_at``."""
    net_changes = changes.groupBy(*EVENT_FIELDS).agg(
        F.max("_ingested_at").alias("_ingested_at"),
        F.sum(weight(changes)).alias("weight"),
    )
    return net_changes.where("weight > 0").drop("weight")
