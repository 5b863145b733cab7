"""Audits of ingested records: row count reconciliation and validation rule failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    ARRIVAL_ORDER,
    EVENT_RULES,
    get_delivery_sort_columns,
    normalize,
    quarantine_id,
    valid_events,
)
from eventmart.bookings.schema import EVENT_FIELDS, FLIGHT_COLUMNS
from eventmart.bookings.state import BUSINESS_ORDER, compare_booking_states
from eventmart.functions.keys import hash_key
from eventmart.functions.measures import zero_if_null, safe_divide, total
from eventmart.operators.latest import latest_per_key
from eventmart.operators.rules import RuleSet

COMPARED_STATE_COLUMNS = ("event_id", "flight_number", "amount")


def layer_reconciliation(bronze: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Return one row with each table's expected row count after loading only ``bronze``.

    Bronze rows equal silver rows plus quarantine rows plus valid and invalid duplicates. All
    counts come from a single scan: rows are aggregated by record, booking and then departure,
    with each step carrying forward the previous counts.
    """
    is_valid = F.col("is_valid")
    # Fields after departure_date only break ties that do not affect these counts.
    sort_columns = get_delivery_sort_columns(
        EVENT_FIELDS[: EVENT_FIELDS.index("departure_date") + 1]
    )
    dedup_key = F.when(is_valid, F.col("event_id")).otherwise(quarantine_id())
    records = (
        normalize(bronze)
        .withColumn("is_valid", rules.all_pass())
        .groupBy(dedup_key.alias("event_id"), "is_valid")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(is_valid, F.struct(*sort_columns))).alias("kept"),
        )
        .select("is_valid", "event_id", "rows", "kept.*")
    )
    bookings = records.groupBy("booking_id", "is_valid").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("records"),
        F.max_by(
            F.struct("departure_date", *FLIGHT_COLUMNS), F.struct(*BUSINESS_ORDER)
        ).alias("trip"),
    )
    departures = bookings.groupBy("is_valid", "trip").agg(
        F.sum("rows").alias("rows"),
        F.sum("records").alias("records"),
        F.count("*").alias("bookings"),
    )

    def sum_if(condition: Column, count_expr: str) -> Column:
        return total(F.when(condition, F.expr(count_expr)))

    has_flight = F.isnotnull("flight_number")
    return departures.select("*", "trip.*").agg(
        total("rows").alias("bronze_rows"),
        sum_if(is_valid, "records").alias("silver_rows"),
        sum_if(is_valid, "rows - records").alias("valid_duplicates"),
        sum_if(~is_valid, "records").alias("quarantine_rows"),
        sum_if(~is_valid, "rows - records").alias("invalid_duplicates"),
        F.count_distinct("departure_date").alias("dim_date_rows"),
        F.count_distinct(F.when(is_valid, hash_key(*FLIGHT_COLUMNS))).alias(
            "dim_flight_rows"
        ),
        sum_if(has_flight, "bookings").alias("fact_rows"),
        sum_if(is_valid & ~has_flight, "bookings").alias("bookings_without_fact"),
    )


def build_source_file_scorecard(
    bronze: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Count the loads and the retained, duplicate and quarantined records per source file."""
    quarantine_key = F.when(~rules.all_pass(), quarantine_id()).alias("quarantine_id")
    file_stats = (
        normalize(bronze)
        .groupBy("_source_file", "_ingested_at", quarantine_key)
        .agg(F.count("*").alias("rows"))
        .groupBy("_source_file")
        .agg(
            F.sum("rows").alias("received_rows"),
            F.count_distinct("_ingested_at").alias("load_count"),
            F.count_distinct("quarantine_id").alias("quarantine_rows"),
            total(F.when(F.isnotnull("quarantine_id"), F.col("rows"))).alias(
                "invalid_rows"
            ),
        )
    )
    # Deliveries tied on arrival order come from the same file, so no tiebreaker is needed.
    latest_events = latest_per_key(
        valid_events(bronze, rules), ["event_id"], ARRIVAL_ORDER
    )
    retained_counts = latest_events.groupBy("_source_file").agg(
        F.count("*").alias("kept_rows")
    )
    received_rows = F.col("received_rows")
    invalid_rows = F.col("invalid_rows")
    return file_stats.join(retained_counts, "_source_file", "left").select(
        "_source_file",
        "received_rows",
        "load_count",
        zero_if_null("kept_rows").alias("kept_rows"),
        (received_rows - invalid_rows - zero_if_null("kept_rows")).alias(
            "valid_duplicates"
        ),
        "quarantine_rows",
        (invalid_rows - F.col("quarantine_rows")).alias("invalid_duplicates"),
        safe_divide(invalid_rows, received_rows).alias("invalid_share"),
    )


def count_daily_rule_failures(
    bronze: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Count the rows that failed each rule, and those that failed only that rule, by ingestion date."""
    failures = rules.failure_text().alias("failures")
    failure_counts = normalize(bronze).groupBy("_ingestion_date", failures).count()

    def count_rows_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    # Pair each failure combination with every rule so that rules with no failures are included.
    per_rule = failure_counts.withColumn("rule_name", F.explode(F.lit(rules.names)))
    failed_rows = count_rows_if(F.find_in_set("rule_name", "failures") > 0)
    return per_rule.groupBy("_ingestion_date", "rule_name").agg(
        F.sum("count").alias("received_rows"),
        failed_rows.alias("failed_rows"),
        count_rows_if(F.col("failures") == F.col("rule_name")).alias("sole_failures"),
        safe_divide(failed_rows, F.sum("count")).alias("failure_rate"),
    )


def assess_added_rule_impact(
    bronze: DataFrame, added_rules: RuleSet, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Return bookings whose state would be changed, added or removed by applying ``added_rules``."""
    states = compare_booking_states(
        valid_events(bronze, rules), added_rules.all_pass(), COMPARED_STATE_COLUMNS
    )
    sides = {"before": F.col("of_all"), "after": F.col("of_seen")}
    return states.where("NOT of_all <=> of_seen").select(
        "booking_id",
        *(
            sides[side][name].alias(f"{name}_{side}")
            for name in COMPARED_STATE_COLUMNS
            for side in sides
        ),
    )
