"""Query entry points that run each audit on the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.audits import deliveries, gold, landing, loads, redeliveries, sequence
from eventmart.bookings.events import STRICTER_RULES
from eventmart.operators.checks import (
    ForeignKey,
    NonNegative,
    NotEmpty,
    NotNull,
    Unique,
    run_checks,
)
from eventmart.operators.rules import RuleSet
from eventmart.sources.dataset import Dataset

# The table checks are not specific to bookings. This suite validates a customer order model.
ORDER_TABLES = ("customer", "orders", "lineitem")
ORDER_CHECKS = (
    *map(NotEmpty, ORDER_TABLES),
    NotNull("orders", ("o_custkey", "o_orderdate", "o_totalprice")),
    NotNull("lineitem", ("l_linenumber", "l_quantity", "l_extendedprice")),
    Unique("orders", ("o_orderkey",)),
    Unique("lineitem", ("l_orderkey", "l_linenumber")),
    ForeignKey("orders", ("o_custkey",), "customer", ("c_custkey",)),
    ForeignKey("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    NonNegative("customer", ("c_acctbal",)),
    NonNegative("lineitem", ("l_quantity", "l_extendedprice")),
)


def landing_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data lost to permissive JSON parsing in each landing file."""
    return landing.audit_json_parsing(Dataset(spark, folder).landing_lines)


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in landing files, including undeclared fields."""
    return landing.profile_schema_drift(Dataset(spark, folder).landing_lines)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing files that duplicate an earlier file under a new name."""
    return landing.find_duplicate_files(Dataset(spark, folder).landing_lines)


def missed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report ingestion gaps and whether the next load cleared the backlog."""
    return loads.find_ingestion_gaps(Dataset(spark, folder).bronze)


def arrival_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each week's events ingested within thresholds of 1 to 30 days."""
    return loads.compute_arrival_completeness(Dataset(spark, folder).bronze)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of counts reconciling bronze with the downstream layers."""
    return deliveries.layer_reconciliation(Dataset(spark, folder).bronze)


def source_file_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the retained, duplicate and quarantined records per source file."""
    return deliveries.build_source_file_scorecard(Dataset(spark, folder).bronze)


def rule_failures_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily failures for each validation rule."""
    return deliveries.count_daily_rule_failures(Dataset(spark, folder).bronze)


def added_rule_impact(
    spark: SparkSession, folder: str, added_rules: RuleSet = STRICTER_RULES
) -> DataFrame:
    """Return bookings whose state would change under additional validation rules."""
    return deliveries.assess_added_rule_impact(
        Dataset(spark, folder).bronze, added_rules
    )


def redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return events redelivered with conflicting payloads."""
    return redeliveries.find_redelivery_conflicts(Dataset(spark, folder).bronze)


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Report which quarantined events were corrected and which are still missing."""
    dataset = Dataset(spark, folder)
    return redeliveries.classify_quarantine_resolution(dataset.bronze, dataset.silver)


def linked_booking_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group bookings linked by events redelivered under a different booking id."""
    return redeliveries.group_linked_bookings(Dataset(spark, folder).bronze)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that arrived after a newer event for the same booking."""
    return sequence.late_events(Dataset(spark, folder).silver)


def lifecycle_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings whose events violate the create, update, cancel order."""
    return sequence.lifecycle_anomalies(Dataset(spark, folder).silver)


def check_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows that fail a not-null or non-negative check."""
    return gold.find_invalid_fact_rows(Dataset(spark, folder).table("fact_booking"))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys in the gold tables."""
    return gold.find_duplicate_keys(Dataset(spark, folder).star)


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact table foreign keys with no matching dimension row."""
    return gold.find_orphan_fact_keys(Dataset(spark, folder).star)


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return dimension members that no booking references."""
    return gold.find_unused_dimension_members(Dataset(spark, folder).star)


def check_dimension_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return dimension keys and attributes that are inconsistent with the row's date or flight."""
    return gold.find_attribute_mismatches(Dataset(spark, folder).star)


def check_composite_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights in silver events that are missing from the flight dimension."""
    dataset = Dataset(spark, folder)
    return gold.find_unmatched_flights(dataset.silver, dataset.table("dim_flight"))


def bookings_without_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings that the gold job skips because they have no flight number."""
    dataset = Dataset(spark, folder)
    return gold.bookings_without_fact(dataset.silver, dataset.table("fact_booking"))


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates that the next gold run would apply to the fact table."""
    dataset = Dataset(spark, folder)
    return gold.build_fact_change_feed(dataset.silver, dataset.table("fact_booking"))


def check_suite_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each check on the customer, order and line item tables."""
    dataset = Dataset(spark, folder)
    tables = {name: dataset.table(name) for name in ORDER_TABLES}
    return run_checks(tables, ORDER_CHECKS).drop("is_first_failure")
