"""Run a job on a dataset folder and return its output.

Each call runs in its own sandbox in the shared folder, so these functions preview the effect of a
job without modifying the source tables.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    EVENT_RULES,
    STRICTER_RULES,
    get_invalid_events,
    valid_events,
)
from eventmart.bookings.state import get_current_state
from eventmart.operators.checks import DataQualityError
from eventmart.operators.joins import semi_join
from eventmart.operators.merge import MergeKeyError
from eventmart.operators.rules import RuleSet
from eventmart.plans import incremental, maintenance, stages, withdrawal
from eventmart.plans.tables import TABLES
from eventmart.session import run_concurrently
from eventmart.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Candidate merge keys as (table, column) pairs. Only the last one is a valid key.
CANDIDATE_KEYS = (
    ("bronze_events", "quarantine_id"),
    ("bronze_events", "event_id"),
    ("silver_events", "booking_id"),
    ("silver_events", "event_id"),
)

KEY_CHECK_SCHEMA = pa.schema(
    {
        "attempt": pa.int32(),
        "source_table": pa.string(),
        "key_column": pa.string(),
        "null_key_rows": pa.int64(),
        "repeated_keys": pa.int64(),
        "outcome": pa.string(),
        "target_rows": pa.int64(),
    }
)


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Process all of bronze into silver and return the silver table."""
    warehouse = Dataset(spark, folder).sandbox(TABLES.bronze, TABLES.silver)
    stages.build_silver(warehouse, TABLES.bronze, TABLES.silver, TABLES.quarantine)
    return warehouse.read(TABLES.silver)


def build_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantine table built from bronze, with ``failed_rules`` comma-separated."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    stages.upsert_quarantine(warehouse, dataset.bronze, TABLES.quarantine)
    stages.report_row_counts(warehouse, TABLES.quarantine)
    quarantined = warehouse.read(TABLES.quarantine)
    return quarantined.withColumn("failed_rules", F.array_join("failed_rules", ","))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Process all of silver into the star schema and return the fact table."""
    warehouse = Dataset(spark, folder).sandbox(TABLES.silver, *TABLES.star)
    stages.build_gold(warehouse, TABLES.silver, *TABLES.star)
    return warehouse.read(TABLES.facts)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the departure dates of current bookings and return the date dimension."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(TABLES.dates)
    stages.upsert_dates(warehouse, get_current_state(dataset.silver), TABLES.dates)
    return warehouse.read(TABLES.dates)


def build_dim_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the flights of current bookings and return the flight dimension."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(TABLES.flights)
    stages.upsert_flights(warehouse, get_current_state(dataset.silver), TABLES.flights)
    return warehouse.read(TABLES.flights)


def validate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored star schema's data quality report. A failure is logged, not raised."""
    warehouse = Dataset(spark, folder).sandbox(*TABLES.star)
    try:
        return stages.validate_gold(warehouse, *TABLES.star)
    except DataQualityError as error:
        log.error("The star failed check %d: %s", error.check_number, error)
        return error.report


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from silver, apply bronze incrementally and return the affected fact rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(TABLES.silver)
    stages.build_gold(warehouse, TABLES.silver, *TABLES.star)
    affected_bookings = incremental.apply_delivery(warehouse, dataset.bronze)
    return semi_join(warehouse.read(TABLES.facts), affected_bookings, ["booking_id"])


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair invalid bronze rows and return the events recovered into silver."""
    dataset = Dataset(spark, folder)
    rejected = get_invalid_events(dataset.bronze)
    pending_events = valid_events(dataset.bronze)
    return maintenance.replay_quarantine(
        dataset.sandbox(TABLES.silver), rejected, pending_events
    )


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking version history built from silver."""
    warehouse = Dataset(spark, folder).sandbox(TABLES.silver)
    maintenance.build_history(warehouse, TABLES.silver, TABLES.history)
    return warehouse.read(TABLES.history)


def repair_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored star schema so that it passes its checks, and return the fact table."""
    warehouse = Dataset(spark, folder).sandbox(TABLES.silver, *TABLES.star)
    rules = EVENT_RULES.extend({"flight_number_required": "flight_number IS NOT NULL"})
    maintenance.repair_gold(warehouse, rules=rules)
    return warehouse.read(TABLES.facts)


def rebuild_from_bronze(
    spark: SparkSession, folder: str, extra_rules: RuleSet = STRICTER_RULES
) -> DataFrame:
    """Run a full rebuild from bronze with additional rules and return the fact table."""
    warehouse = Dataset(spark, folder).sandbox(
        TABLES.bronze, TABLES.silver, *TABLES.star
    )
    maintenance.rebuild(warehouse, rules=EVENT_RULES.extend(extra_rules.conditions))
    return warehouse.read(TABLES.facts)


def withdraw_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the facts from bronze, withdraw mostly invalid files and return the fact table diff."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(TABLES.bronze)
    stages.build_silver(warehouse, TABLES.bronze, TABLES.silver, TABLES.quarantine)
    stages.build_gold(warehouse, TABLES.silver, *TABLES.star)
    facts_before = warehouse.read(TABLES.facts)
    withdrawal.withdraw_files(
        warehouse, withdrawal.find_mostly_invalid_files(dataset.bronze)
    )
    return withdrawal.diff_facts(facts_before, warehouse.read(TABLES.facts))


def merge_key_guard(
    spark: SparkSession,
    folder: str,
    candidates: Sequence[tuple[str, str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Upsert into a new table with each candidate key, and report which are rejected and why."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()

    def try_upsert(attempt: int, source: str, key: str) -> dict[str, object]:
        target = f"attempt_{attempt}"
        try:
            warehouse.upsert(target, dataset.table(source), [key])
            result = 0, 0, "CREATED"
        except MergeKeyError as error:
            log.info("%s", error)
            result = error.null_key_rows, error.repeated_keys, error.reason
        row_count = warehouse.read(target).count() if warehouse.exists(target) else None
        return dict(
            zip(
                KEY_CHECK_SCHEMA.names,
                (attempt, source, key, *result, row_count),
                strict=True,
            )
        )

    tasks = (
        partial(try_upsert, attempt, *candidate)
        for attempt, candidate in enumerate(candidates, 1)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(run_concurrently(spark, *tasks), KEY_CHECK_SCHEMA)
    )
