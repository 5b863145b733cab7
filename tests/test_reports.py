"""Reconciliation tests and hand-calculated cases for reports and audits."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from eventmart.audits import loads, redeliveries, sequence
from eventmart.audits import queries as audits
from eventmart.bookings.star import Star
from eventmart.bookings.state import get_active_bookings
from eventmart.plans.queries import validate_gold
from eventmart.reports import queries as reports
from eventmart.reports import revenue
from eventmart.reports.routes import top_routes
from eventmart.sources.dataset import Dataset
from tests.builders import (
    make_event,
    make_events_df,
    make_df,
    collect_records,
    collect_tuples,
    values,
)


def test_route_report_is_sorted_by_month_and_descending_revenue(spark, sample_dataset):
    report = collect_records(
        reports.route_performance_from_bronze(spark, sample_dataset)
    )
    sort_keys = [
        (row["year"], row["month"], -row["booking_revenue_eur"]) for row in report
    ]
    assert sort_keys == sorted(sort_keys)


def test_source_file_counts_reconcile_with_layer_counts(spark, awkward_dataset):
    (layer_counts,) = collect_records(
        audits.layer_reconciliation(spark, awkward_dataset)
    )
    count_columns = [
        "silver_rows",
        "valid_duplicates",
        "quarantine_rows",
        "invalid_duplicates",
    ]
    scorecard_df = audits.source_file_scorecard(spark, awkward_dataset)
    totals = (
        scorecard_df.withColumnRenamed("kept_rows", "silver_rows")
        .groupBy()
        .sum(*count_columns)
        .first()
    )

    assert list(totals) == [layer_counts[column] for column in count_columns]
    assert min(totals) > 0 and sum(totals) == layer_counts["bronze_rows"]


def test_violation_details_match_violation_counts(spark, awkward_dataset):
    summary_counts = dict(
        collect_tuples(
            validate_gold(spark, awkward_dataset), "check_number", "violation_count"
        )
    )
    detail_counts = Counter(
        values(audits.check_duplicate_keys(spark, awkward_dataset), "check_number")
    )
    orphan_counts = Counter(
        values(audits.check_orphan_keys(spark, awkward_dataset), "dimension_table")
    )
    failing_rows = collect_records(audits.check_failing_rows(spark, awkward_dataset))
    detail_counts[6] = sum(bool(row["null_columns"]) for row in failing_rows)
    detail_counts[12], detail_counts[13] = (
        orphan_counts["dim_date"],
        orphan_counts["dim_flight"],
    )
    detail_counts[14] = sum(bool(row["negative_columns"]) for row in failing_rows)

    assert detail_counts == {number: summary_counts[number] for number in range(6, 15)}


def test_closing_revenue_matches_active_booking_total(spark, awkward_dataset):
    silver_df = Dataset(spark, awkward_dataset).silver
    last_day = (
        revenue.daily_revenue_movement(silver_df).orderBy(F.desc("event_date")).first()
    )
    assert (
        last_day.closing_revenue
        == get_active_bookings(silver_df).agg(F.sum("amount")).first()[0]
    )


def test_exactly_five_times_median_fare_is_not_an_outlier(spark):
    amounts = ["1.99", "2", "10", "11", "50", "50.01"]
    events = (
        make_event(f"E{n}", f"B{n}", amount=Decimal(amount))
        for n, amount in enumerate(amounts)
    )
    outliers_df = revenue.amount_outliers(make_events_df(spark, *events))
    assert collect_tuples(outliers_df, "booking_id", "median_fare", "direction") == [
        ("B0", 10, "LOW"),
        ("B5", 10, "HIGH"),
    ]


def test_january_previous_revenue_uses_only_december(spark):
    months = [(2024, 12), (2025, 0), (2025, 1)]
    fact_rows = ((key, "F", "ACTIVE", Decimal(key + 1)) for key in range(len(months)))
    star = Star(
        make_df(
            spark,
            "date_key int, year int, month int",
            *((k, *m) for k, m in enumerate(months)),
        ),
        make_df(spark, "flight_key string, route string", ("F", "AAA-BBB")),
        make_df(
            spark,
            "date_key int, flight_key string, booking_status string, amount dec",
            *fact_rows,
        ),
    )
    assert collect_tuples(
        top_routes(star).where("month = 1"), "revenue", "previous_revenue"
    ) == [(3, 1)]


def test_detects_each_lifecycle_anomaly_type(spark):
    event_types = ["UPDATED", "CREATED", "CANCELLED", "CANCELLED", "CREATED"]
    anomalous_events = (
        make_event(f"E{n}", "B1", kind, hour=n) for n, kind in enumerate(event_types)
    )
    events_df = make_events_df(
        spark,
        *anomalous_events,
        make_event("E8", "B2", "UPDATED"),
        make_event("E9", "B3"),
    )
    assert collect_tuples(sequence.lifecycle_anomalies(events_df)) == [
        ("B1", "BEFORE_CREATION", 1, "E0"),
        ("B1", "REACTIVATED", 1, "E4"),
        ("B1", "REPEATED_CANCELLATION", 1, "E3"),
        ("B1", "REPEATED_CREATION", 1, "E4"),
        ("B2", "NO_CREATION", 1, "E8"),
    ]


def test_conflicting_versions_tie_only_at_latest_ingestion_time(spark):
    bronze_df = make_events_df(
        spark,
        make_event("respelled"),
        make_event("respelled", currency=" eur"),
        make_event("tied"),
        make_event("tied", flight_number=None),
        make_event("settled"),
        make_event("settled", "B2"),
        make_event("settled", loaded=200),
        make_event("settled", loaded=200),
    )
    assert collect_tuples(redeliveries.find_redelivery_conflicts(bronze_df)) == [
        ("settled", 4, 2, "booking_id", False),
        ("tied", 2, 2, "flight_number", True),
    ]


def test_ingestion_gaps_distinguish_delayed_from_missing_loads(spark):
    rows_per_day = {0: 2, 2: 4, 3: 2, 6: 3}
    events = (
        make_event(loaded=24 * day)
        for day, count in rows_per_day.items()
        for _ in range(count)
    )
    assert collect_tuples(
        loads.find_ingestion_gaps(make_events_df(spark, *events))
    ) == [
        (date(2025, 3, 4), 1, 2, 4, 1.0),
        (date(2025, 3, 7), 2, 2, 3, 0.5),
    ]
