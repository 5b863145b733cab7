"""Tests for error bounds of approximate metrics and anomaly alerts on source files."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from eventmart.bookings.events import normalize
from eventmart.bookings.schema import EVENT_FIELDS
from eventmart.monitoring import queries, sketches
from eventmart.monitoring.anomalies import anomaly_alerts
from eventmart.sources.dataset import Dataset
from tests.builders import make_event, make_events_df, collect_records, collect_tuples


@pytest.fixture
def bronze(spark, dataset):
    return collect_records(Dataset(spark, dataset).bronze)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, dataset, bronze):
    expected = []
    for column in sorted(EVENT_FIELDS):
        values = [row[column] for row in bronze]
        blank_count = sum(
            isinstance(value, str) and not value.strip(" ") for value in values
        )
        expected.append(
            (
                column,
                len(values),
                values.count(None),
                blank_count,
                approx_count(len({*values} - {None})),
            )
        )
    assert collect_tuples(queries.approx_column_profile(spark, dataset)) == expected


def test_distinct_ids_per_period(spark, dataset, bronze):
    rows_by_period = defaultdict(list)
    for row in bronze:
        day = row["_ingestion_date"]
        for period in (("all", None), ("day", day), ("month", day.replace(day=1))):
            rows_by_period[period].append(row)

    def approx_distinct_count(rows, column):
        return approx_count(
            len({(row[column] or "").strip(" ") for row in rows} - {""})
        )

    assert collect_tuples(queries.approx_distinct_bookings(spark, dataset)) == [
        (
            *period,
            len(rows),
            approx_distinct_count(rows, "booking_id"),
            approx_distinct_count(rows, "event_id"),
        )
        for period, rows in sorted(rows_by_period.items())
    ]


def test_sketches_merge_across_runs_without_double_counting(spark, warehouse):
    for day in (0, 1, 1):
        daily_events_df = make_events_df(
            spark, make_event(f"E{day}", "B1", loaded=24 * day)
        )
        sketches.update_daily_summaries(warehouse, daily_events_df, "days")
    period_counts_df = sketches.distinct_per_period(warehouse.read("days"))
    assert collect_tuples(period_counts_df.where("grain = 'all'")) == [
        ("all", None, 2, 1, 2)
    ]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, dataset, bronze):
    lags_by_date = defaultdict(list)
    for row in bronze:
        if row["event_timestamp"]:
            lag = row["_ingested_at"] - row["event_timestamp"]
            lags_by_date[row["_ingestion_date"]].append(lag.total_seconds())

    daily_stats = collect_records(queries.approx_ingestion_lag(spark, dataset))
    assert sorted(stats["_ingestion_date"] for stats in daily_stats) == sorted(
        lags_by_date
    )
    for stats in daily_stats:
        exact_lags = sorted(lags_by_date[stats["_ingestion_date"]])
        assert stats["row_count"] == len(exact_lags)
        assert stats["negative_count"] == sum(lag < 0 for lag in exact_lags)
        assert stats["max_seconds"] == exact_lags[-1]
        for column, quantile in sketches.LAG_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(exact_lags)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(exact_lags)), len(exact_lags)
            )
            assert exact_lags[min_rank - 1] <= stats[column] <= exact_lags[max_rank - 1]


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, dataset
):
    rows = collect_records(normalize(Dataset(spark, dataset).bronze))
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in queries.MONITORED_KEYS
        if row[column]
    )
    estimated_counts = {
        (column, key): n
        for column, key, n in collect_tuples(queries.approx_hot_keys(spark, dataset))
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            abs(estimate - exact_counts[key]) <= 0.005 * len(rows) <= exact_counts[key]
        )


def test_only_anomalous_files_raise_alerts(spark):
    def make_file_events(file_name, row_count=60, **fields):
        event_types = ("CREATED", "CREATED", "UPDATED", "UPDATED", "CANCELLED")
        defaults = {"hour": 90, "_source_file": file_name}
        return [
            make_event(**{"kind": event_types[n % 5], **defaults, **fields})
            for n in range(row_count)
        ]

    file_batches = [
        *(make_file_events(f"usual {i}", row_count=55 + i) for i in range(12)),
        make_file_events("flood", row_count=600),
        make_file_events("dollars", currency="USD"),
        make_file_events("cents", amount=Decimal(1_000)),
        make_file_events("backlog", hour=-900),
    ]
    alerts_df = anomaly_alerts(
        make_events_df(spark, *(row for batch in file_batches for row in batch))
    )
    assert collect_tuples(alerts_df, "_source_file", "metric", "direction") == [
        ("backlog", "late_share", "HIGH"),
        ("backlog", "typical_lag_hours", "HIGH"),
        ("cents", "typical_fare", "HIGH"),
        ("dollars", "failing_currency_is_eur", "HIGH"),
        ("dollars", "invalid_share", "HIGH"),
        ("flood", "row_count", "HIGH"),
    ]
