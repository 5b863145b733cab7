"""Tests that window functions return the same results on sliced and unsliced histories."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from eventmart.cli import QUERIES
from eventmart.operators import history
from eventmart.operators.history import (
    EarlierMax,
    EarlierTotal,
    History,
    Next,
    Previous,
)
from eventmart.specs import load_spec_sql
from tests.builders import make_df, collect_tuples
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def steps():
    rng = Random(5)
    keys = ["long"] * 150 + ["medium"] * 40 + [f"short {n // 2}" for n in range(21)]
    rows = [
        (key, rng.randrange(9), f"#{i}", rng.choice([None, None, *range(-3, 40)[::7]]))
        for i, key in enumerate(keys)
    ]
    return rng.sample(rows, len(rows))


def reference_history(rows):
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, times, names, values = zip(*key_rows, strict=True)
        padded = (None, *values, None)
        for i, value in enumerate(values):
            preceding = [x for x in values[:i] if x is not None]
            features = (
                padded[i],
                padded[i + 2],
                sum(preceding),
                max(preceding, default=None),
            )
            yield key, times[i], names[i], value, *features


def build_window_features():
    value = F.col("value")
    return {
        feature_cls.__name__: feature_cls(value)
        for feature_cls in (Previous, Next, EarlierTotal, EarlierMax)
    }


def sliced(spark, rows, slice_rows):
    df = make_df(spark, "key string, time int, name string, value int", *rows)
    return History.of(df, "key", ["time", "name"], slice_rows)


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 1_000])
def test_window_features_are_independent_of_slice_size(spark, steps, slice_rows):
    result = sliced(spark, steps, slice_rows).with_columns(**build_window_features())
    assert result.has_long_keys == (slice_rows < 150)
    assert collect_tuples(result.rows()) == list(reference_history(steps))


def test_window_features_skip_filtered_rows_and_empty_slices(spark, steps):
    filtered = (
        sliced(spark, steps, 3)
        .where(F.col("value") > 30)
        .with_columns(**build_window_features())
    )
    assert collect_tuples(filtered.rows()) == list(
        reference_history(row for row in steps if (row[3] or 0) > 30)
    )


def test_hot_key_is_sliced_evenly_with_tied_timestamps(spark):
    df = spark.range(60_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    slice_counts_df = (
        History.of(df, "key", ["time", "id"], 2_000).sliced.groupBy("_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 5_000


def test_slice_boundaries_exclude_long_strings(spark):
    df = spark.range(400).withColumns({"long": F.lit("x" * 5_000), "short": F.lit("x")})
    assert History.of(df, "long", ["id"], 50).has_long_keys
    assert not History.of(df, "short", ["long", "id"], 50).has_long_keys


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("audits", "late_events"),
        ("audits", "lifecycle_anomalies"),
        ("plans", "booking_history"),
        ("reports", "booking_curve"),
        ("reports", "daily_revenue_movement"),
        ("reports", "rebooking_flows"),
    ],
)
def test_queries_match_sql_spec_with_small_slices(
    spark, awkward_dataset, monkeypatch, package, name
):
    monkeypatch.setattr(history, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(history, "SLICES_PER_PARTITION", 1_000)
    sql = load_spec_sql(f"eventmart.{package}", name)
    assert_matches_sql(QUERIES[name](spark, awkward_dataset), sql, awkward_dataset)
