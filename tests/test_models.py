"""Tests that models beat simple baselines on held-out bookings without data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.bookings.state import get_first_creations
from eventmart.models import amount, cancellation, demand, queries, segments
from eventmart.sources.dataset import Dataset
from tests.builders import at_hour, make_event, make_events_df, collect_tuples, values


def table(df):
    return df.toArrow().to_pandas()


def test_cancellation_risk_meets_auc_threshold_on_holdout(spark, sample_dataset):
    holdout_pdf = table(
        queries.cancellation_risk_model(spark, sample_dataset).where("!is_training")
    )
    positive_ranks = holdout_pdf.cancel_probability.rank()[holdout_pdf.is_cancelled]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(holdout_pdf) - len(positive_ranks)
    )
    assert auc >= 0.65


def test_amount_model_beats_flat_fare_baseline(spark, sample_dataset):
    silver_df = Dataset(spark, sample_dataset).silver
    passenger_counts_df = get_first_creations(silver_df).select(
        "booking_id", "passenger_count"
    )
    scored_pdf = table(
        queries.booking_amount_model(spark, sample_dataset).join(
            passenger_counts_df, "booking_id"
        )
    )
    actual = scored_pdf.amount.astype(float)
    is_holdout = ~scored_pdf.is_training
    baseline = (
        scored_pdf.passenger_count
        * (actual / scored_pdf.passenger_count)[scored_pdf.is_training].median()
    )

    def median_absolute_error(predicted):
        return (predicted - actual)[is_holdout].abs().median()

    assert median_absolute_error(
        scored_pdf.expected_amount
    ) <= 0.8 * median_absolute_error(baseline)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dataset):
    forecast_pdf = table(queries.route_demand_forecast(spark, sample_dataset))
    daily_demand_df = demand.daily_demand(Dataset(spark, sample_dataset).silver)
    last_week_df = daily_demand_df.where(
        F.datediff(F.lit(queries.FORECAST_FROM), "day").between(1, 7)
    )
    last_week_counts = {
        (route, day.weekday()): count
        for route, day, count in collect_tuples(last_week_df)
    }
    baseline = [
        last_week_counts.get((r.route, r.forecast_date.weekday()), 0)
        for r in forecast_pdf.itertuples()
    ]

    actual = forecast_pdf.actual_bookings
    predicted = forecast_pdf.forecast_bookings
    assert ((predicted - actual) ** 2).sum() <= 0.8 * ((baseline - actual) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_segments_are_compact_and_bookings_match_nearest_centroid(
    spark, sample_dataset
):
    segments_pdf = table(queries.booking_segments(spark, sample_dataset))
    features = np.log(
        [
            1 + segments_pdf.lead_days,
            segments_pdf.passenger_count,
            1 + segments_pdf.fare,
        ]
    ).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy() - 1
    assert set(labels) == set(range(5))

    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_every_edge_case_booking_gets_in_range_prediction(spark, awkward_dataset):
    expected_ids = values(
        get_first_creations(Dataset(spark, awkward_dataset).silver), "booking_id"
    )
    for query, column, lower_bound, upper_bound in (
        (queries.cancellation_risk_model, "cancel_probability", 0, 1),
        (queries.booking_amount_model, "expected_amount", 0, 1e300),
        (queries.booking_segments, "segment", 1, 5),
    ):
        predictions = collect_tuples(
            query(spark, awkward_dataset), "booking_id", column
        )
        assert [booking_id for booking_id, _ in predictions] == expected_ids
        assert all(lower_bound <= value <= upper_bound for _, value in predictions)


def test_holdout_label_does_not_leak_into_cancellation_risk(spark):
    history = [
        make_event("E1", "B1"),
        make_event("E2", "B1", "CANCELLED", hour=720),
        make_event("E3", "B2", booking_channel=None),
        make_event("E4", "B2", "CANCELLED", hour=720.001),
        make_event("E5", "B3", hour=10, booking_channel="unseen"),
    ]
    without_cancellation, with_cancellation = (
        collect_tuples(
            cancellation.cancellation_risk(
                make_events_df(spark, *history, *extra_events), at_hour(10)
            )
        )
        for extra_events in ([], [make_event("E6", "B3", "CANCELLED", hour=10)])
    )
    assert [row[1:3] for row in with_cancellation] == [
        (True, True),
        (True, False),
        (False, True),
    ]
    assert [row[3] for row in with_cancellation] == pytest.approx(
        [row[3] for row in without_cancellation]
    )


def test_expected_amount_is_unaffected_by_outliers_and_holdout_amounts(spark):
    training_amounts = [20, 20, 20, 20, 20, 0, 2_000]
    training_events = (
        make_event(f"E{n}", f"B{n}", amount=Decimal(value))
        for n, value in enumerate(training_amounts)
    )
    holdout_event = make_event(
        "E9", "B9", hour=10, amount=Decimal(7), passenger_count=3
    )
    scored_df = amount.expected_amounts(
        make_events_df(spark, *training_events, holdout_event), at_hour(10)
    )
    assert values(scored_df, "expected_amount") == pytest.approx(
        [20] * len(training_amounts) + [60]
    )


def test_constant_weekly_seasonality_is_forecast_exactly(spark):
    monday_events = (
        make_event(f"E{n}", f"B{n}", hour=168 * (n // 2)) for n in range(8)
    )
    holdout_events = (
        make_event(f"X{n}", f"Y{n}", hour=168 * 4 + 24, arrival_airport=airport)
        for n, airport in enumerate(["BBB", "NEW"])
    )
    events_df = make_events_df(spark, *monday_events, *holdout_events)
    assert collect_tuples(
        demand.demand_forecast(events_df, date(2025, 3, 31), days=2)
    ) == [
        ("AAA-BBB", date(2025, 3, 31), 0, pytest.approx(2)),
        ("AAA-BBB", date(2025, 4, 1), 1, 0),
    ]


def test_forecast_includes_old_bookings_but_ignores_1970_outlier(spark):
    def forecast(*weeks_ago):
        creation_events = (
            make_event(f"E{n}", f"B{n}", hour=-168 * n) for n in weeks_ago
        )
        forecast_df = demand.demand_forecast(
            make_events_df(spark, *creation_events), date(2025, 3, 3), days=1
        )
        return values(forecast_df, "forecast_bookings")[0]

    assert forecast(30) > 0
    assert forecast(1, 2, 30, 31) > forecast(1, 2, 31)
    assert forecast(1, 2, 2_878) == pytest.approx(forecast(1, 2)) == 1


def test_identical_bookings_share_segment_with_fewer_distinct_points_than_segments(
    spark,
):
    events = (
        make_event(f"E{n}", f"B{n}", passenger_count=1 + n // 3) for n in range(5)
    )
    segments_df = segments.booking_segments(make_events_df(spark, *events))
    assert (
        collect_tuples(segments_df, "passenger_count", "segment")
        == [(1, 1)] * 3 + [(2, 2)] * 2
    )
