"""Tests for key, date and measure column functions."""

from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

from pyspark.sql import functions as F

from eventmart.functions.dates import date_key, date_from_key, utc_date, week_start
from eventmart.functions.keys import fingerprint, hash_key
from eventmart.functions.measures import mean_amount, safe_divide
from tests.builders import make_df, collect_records


def evaluate(spark, schema, expression, *rows):
    result_df = make_df(spark, schema, *rows).select(expression.alias("value"))
    return [row["value"] for row in collect_records(result_df)]


def test_fingerprint_encodes_nulls_and_hash_key_skips_them(spark):
    hashes = F.array(fingerprint(F.col("a"), F.col("b")), hash_key("a", "b"))
    hash_inputs = [["<null>||é", "é"], ["||é", "||é"]]
    assert evaluate(spark, "a string, b string", hashes, (None, "é"), ("", "é")) == [
        [sha256(text.encode()).hexdigest() for text in row] for row in hash_inputs
    ]


def test_utc_date_handles_midnight_boundary_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, tzinfo=UTC),
        datetime(2025, 3, 8, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    dates = evaluate(spark, "t timestamp", utc_date("t"), *zip(timestamps, strict=True))
    assert dates == [timestamp.date() for timestamp in timestamps]


def test_weeks_start_on_monday(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    week_starts = evaluate(
        spark, "d date", week_start(F.col("d")), (sunday,), (monday,)
    )
    assert week_starts == [date(2024, 12, 30), monday]


def test_only_valid_date_keys_round_trip(spark):
    keys = [(20240229,), (20250229,), (250206,), (-20240229,), (None,)]
    assert evaluate(spark, "k bigint", date_key(date_from_key(F.col("k"))), *keys) == [
        20240229,
        *[None] * 4,
    ]


def test_mean_amount_rounds_to_six_decimals_and_then_to_cents(spark):
    cases = {
        ("100.00", 20_001): "0.01",
        ("100.00", 20_003): "0.00",
        ("-0.01", 2): "-0.01",
    }
    rows = [(Decimal(revenue), count) for revenue, count in [*cases, ("0", 0)]]
    mean = mean_amount(F.col("revenue"), F.col("n"))
    means = evaluate(spark, "revenue decimal(20,2), n bigint", mean, *rows)
    assert means == [*map(Decimal, cases.values()), None]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    quotient = safe_divide(F.col("a"), F.col("b"))
    assert evaluate(spark, "a int, b int", quotient, (1, 4), (1, 0)) == [0.25, None]
