"""Audits of redelivered events, run on the data before deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    ARRIVAL_ORDER,
    EVENT_RULES,
    normalize,
    valid_events,
)
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.functions.text import concat_matching_names
from eventmart.operators.checks import repeated_keys
from eventmart.operators.components import connected_components
from eventmart.operators.joins import join_summaries
from eventmart.operators.rules import RuleSet

PAYLOAD_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")


def find_redelivery_conflicts(
    bronze: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Return events whose valid deliveries have conflicting payloads, with the differing fields.

    ``is_tied`` is true when multiple versions tie for the latest arrival, so deduplication uses
    their payload values as the tiebreaker.
    """
    # Most events arrive once, so find duplicate ids first and compare fields only for those.
    duplicate_ids = repeated_keys(normalize(bronze), ["event_id"])
    deliveries = join_summaries(
        valid_events(bronze, rules), duplicate_ids, "event_id", "row_count"
    )
    versions = (
        deliveries.groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )
    # Wrap each field in a struct so that min and max do not ignore nulls.
    field_differs = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in PAYLOAD_FIELDS
    }
    # There is a tie if the max and min ids among the latest-arriving versions differ.
    version_id = F.col("number")
    max_id, min_id = (
        F.max_by(version_id, F.struct("arrival", tiebreaker))
        for tiebreaker in (version_id, -version_id)
    )
    events = versions.groupBy("event_id").agg(
        F.sum("copies").alias("delivery_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(field_differs).alias("differing_fields"),
        (max_id != min_id).alias("is_tied"),
    )
    return events.where("version_count > 1")


def classify_quarantine_resolution(
    bronze: DataFrame, silver: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Return the resolution status of each event that has an invalid delivery.

    The status is CORRECTED if a valid delivery was ingested with or after the last invalid one,
    VALID_EARLIER if only an older valid one exists in bronze or silver, and MISSING otherwise.

    Deliveries are pre-aggregated by event and load, so each window partition holds at most one
    row per load, regardless of the number of redeliveries.
    """
    ingested_at = F.col("_ingested_at")
    is_valid = F.col("is_valid")
    load_stats = (
        normalize(bronze)
        .where("event_id != ''")
        .withColumn("is_valid", rules.all_pass())
        .groupBy("event_id", "_ingested_at")
        .agg(
            F.count_if(~is_valid).alias("invalid_rows"),
            F.bool_or(is_valid).alias("is_valid"),
        )
    )
    # Silver rows prove a valid version exists. With no ingestion time, they never count as corrections.
    silver_ids = silver.select("event_id", F.lit(True).alias("is_valid"))
    last_invalid_at = F.max(F.when(F.col("invalid_rows") > 0, ingested_at))
    quarantined_events = (
        load_stats.unionByName(silver_ids, allowMissingColumns=True)
        .withColumn(
            "last_invalid_at", last_invalid_at.over(Window.partitionBy("event_id"))
        )
        .where(F.isnotnull("last_invalid_at"))
    )

    corrected_at = F.min(
        F.when(is_valid & (ingested_at >= F.col("last_invalid_at")), ingested_at)
    )
    status = (
        F.when(corrected_at.isNotNull(), "CORRECTED")
        .when(F.bool_or(is_valid), "VALID_EARLIER")
        .otherwise("MISSING")
    )
    return quarantined_events.groupBy("event_id").agg(
        F.sum("invalid_rows").alias("invalid_rows"),
        last_invalid_at.alias("last_invalid_at"),
        corrected_at.alias("corrected_at"),
        status.alias("status"),
    )


def group_linked_bookings(bronze: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Group bookings that share events, directly or transitively, into connected components.

    A correction under a different booking id affects both bookings, so each group must be
    reviewed or reprocessed as a unit. ``group_id`` is the group's minimum booking id.
    """
    event_bookings = valid_events(bronze, rules).select("event_id", "booking_id")
    min_booking_id = F.min("booking_id").alias("least")
    max_booking_id = F.max("booking_id").alias("greatest")
    events = event_bookings.groupBy("event_id").agg(
        min_booking_id, max_booking_id, F.count("*").alias("deliveries")
    )
    shared_events = events.where("least != greatest").drop("greatest")
    # Link each booking to the event's minimum booking id to avoid generating all pairwise edges.
    edges = join_summaries(
        event_bookings, shared_events, "event_id", "deliveries"
    ).select("booking_id", "least")
    return connected_components(edges).toDF("booking_id", "group_id", "group_size")
