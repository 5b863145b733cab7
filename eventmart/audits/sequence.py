"""Audits of each booking's validated events for ordering issues that row-level rules cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.state import (
    BUSINESS_ORDER,
    build_event_history,
    is_cancellation,
    is_creation,
)
from eventmart.operators.history import (
    EarlierMax,
    EarlierTotal,
    History,
    Next,
    Previous,
)

LOAD_ORDER = ("_ingested_at", "event_timestamp", "event_id")


def late_events(events: DataFrame) -> DataFrame:
    """Return events ingested after a newer event for the same booking, with the max prior event time.

    Events within a load are sorted by ascending event time, so any greater preceding timestamp
    must come from an earlier load. A single running maximum is enough to detect it.
    """
    load_history = History.of(events, "booking_id", LOAD_ORDER)
    with_running_max = load_history.with_columns(
        newest_known_timestamp=EarlierMax(F.col("event_timestamp"))
    ).rows()
    return with_running_max.where("newest_known_timestamp > event_timestamp").select(
        "event_id",
        "booking_id",
        "event_type",
        "event_timestamp",
        "_ingested_at",
        "newest_known_timestamp",
    )


def lifecycle_anomalies(events: DataFrame) -> DataFrame:
    """Count events that violate the create, update, cancel order, per booking and anomaly type."""
    history = build_event_history(events).with_columns(
        follows_cancellation=Previous(is_cancellation()),
        earlier_creations=EarlierTotal(is_creation().cast("int")),
        precedes_creation=Next(is_creation()),
    )
    was_created = F.col("earlier_creations") > 0
    anomaly_labels = F.array(
        F.when(~was_created & ~is_creation(), "BEFORE_CREATION"),
        F.when(was_created & is_creation(), "REPEATED_CREATION"),
        F.when(F.col("follows_cancellation") & ~is_cancellation(), "REACTIVATED"),
        F.when(
            F.col("follows_cancellation") & is_cancellation(), "REPEATED_CANCELLATION"
        ),
    )
    flagged_events = (
        history.rows()
        .withColumn("anomaly", F.explode(anomaly_labels))
        .where(F.isnotnull("anomaly"))
    )
    anomaly_counts = flagged_events.groupBy("booking_id", "anomaly").agg(
        F.count("*").alias("event_count"),
        F.min(F.struct(*BUSINESS_ORDER)).event_id.alias("first_event_id"),
        (F.count_if("precedes_creation") > 0).alias("ends_in_creation"),
    )
    never_created = (F.col("anomaly") == "BEFORE_CREATION") & ~F.col("ends_in_creation")
    anomaly = (
        F.when(never_created, "NO_CREATION")
        .otherwise(F.col("anomaly"))
        .alias("anomaly")
    )
    return anomaly_counts.select("booking_id", anomaly, "event_count", "first_event_id")
