"""Tests for event normalization, validation, deduplication and quarantine."""

from datetime import timedelta
from decimal import Decimal
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    EVENT_RULES,
    clean_events,
    normalize,
    quarantine_rows,
)
from eventmart.bookings.schema import EVENT_FIELDS, TEXT_FIELDS
from eventmart.operators.rules import RuleSet
from eventmart.sources.dataset import Dataset
from tests.builders import (
    at_hour,
    make_event,
    make_events_df,
    collect_records,
    collect_tuples,
    values,
)


def failed_rules(spark, record, rules=EVENT_RULES):
    (annotated_row,) = collect_records(
        rules.annotate(normalize(make_events_df(spark, record)))
    )
    assert annotated_row["is_valid"] == (not annotated_row["failed_rules"])
    return annotated_row["failed_rules"]


def test_normalize_trims_spaces_and_standardizes_case_of_non_id_fields(spark):
    raw_event = make_event(
        " eA1 ",
        " bX ",
        event_type=" booking_created",
        flight_number="straße 1 ",
        departure_airport="\taaa ",
        arrival_airport="   ",
        currency=None,
        booking_channel=" KIOSK\N{NO-BREAK SPACE}",
        _source_file=" A.json",
    )
    assert collect_records(normalize(make_events_df(spark, raw_event))) == [
        make_event(
            "eA1",
            "bX",
            flight_number="STRASSE 1",
            departure_airport="\tAAA",
            arrival_airport="",
            currency=None,
            booking_channel="kiosk\N{NO-BREAK SPACE}",
            _source_file=" A.json",
        )
    ]


@given(
    texts=st.lists(
        st.text(" \taZßİΣǅ\n", max_size=6) | st.none(), min_size=20, max_size=40
    )
)
def test_normalize_is_idempotent(spark, texts):
    normalized_df = normalize(
        make_events_df(
            spark, *(make_event(**dict.fromkeys(TEXT_FIELDS, t)) for t in texts)
        )
    )
    assert collect_records(normalize(normalized_df)) == collect_records(normalized_df)


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        ({"event_id": " "}, ["event_id_required"]),
        ({"booking_id": None}, ["booking_id_required"]),
        ({"kind": "CANCELED"}, ["valid_event_type"]),
        ({"event_timestamp": None}, ["event_timestamp_required"]),
        ({"departure_date": None}, ["departure_date_required"]),
        ({"departure_airport": "AAA\t"}, ["valid_departure_airport"]),
        ({"arrival_airport": "BBB\n\n"}, ["valid_arrival_airport"]),
        ({"arrival_airport": " aaa"}, ["different_airports"]),
        ({"arrival_airport": None}, ["valid_arrival_airport", "different_airports"]),
        ({"passenger_count": 0}, ["positive_passenger_count"]),
        ({"amount": Decimal("-0.01")}, ["non_negative_amount"]),
        ({"currency": "USD"}, ["currency_is_eur"]),
        ({"amount": Decimal(0), "currency": " eur"}, []),
        ({"departure_airport": "BBB\n"}, []),
        ({"flight_number": None, "booking_channel": None}, []),
    ],
)
def test_event_fails_only_expected_rules(spark, fields, expected):
    assert failed_rules(spark, make_event(**fields)) == expected


def test_all_null_row_fails_every_rule_in_order(spark):
    assert (
        failed_rules(spark, make_event(**dict.fromkeys(EVENT_FIELDS)))
        == EVENT_RULES.names
    )
    assert len(EVENT_RULES.names) == 11


def test_extend_accepts_column_and_sql_rules(spark):
    rules = EVENT_RULES.extend(
        {"has_flight": F.length("flight_number") > 0, "cheap": "amount < 5"}
    )
    record = make_event(flight_number=None, currency="USD")
    assert failed_rules(spark, record, rules) == [
        "currency_is_eur",
        "has_flight",
        "cheap",
    ]


def test_rule_names_must_be_unique_and_contain_no_commas():
    with pytest.raises(ValueError, match="currency_is_eur"):
        EVENT_RULES.extend({"currency_is_eur": "true"})
    with pytest.raises(ValueError, match="commas"):
        RuleSet({"a,b": "true"})


def test_split_covers_input_without_overlap(spark, awkward_dataset):
    normalized_df = normalize(Dataset(spark, awkward_dataset).bronze)
    valid_df, invalid_df = EVENT_RULES.split(normalized_df)
    assert collect_tuples(
        valid_df.union(invalid_df.select(valid_df.columns))
    ) == collect_tuples(normalized_df)


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (
            make_event(hour=9, loaded=100),
            make_event(booking_id="A0", hour=1, loaded=101),
        ),
        (make_event(hour=1, _source_file="z.json"), make_event(hour=2)),
        (
            make_event(_source_file="Z.json", kind="UPDATED"),
            make_event(_source_file="a.json"),
        ),
        (
            make_event(flight_number=None, passenger_count=9),
            make_event(flight_number=""),
        ),
        (make_event(loaded=200, currency="USD"), make_event(loaded=100)),
    ],
    ids=["arrival", "business time", "file name", "payload", "invalid redelivery"],
)
def test_deduplication_precedence(spark, loser, winner):
    assert collect_records(
        clean_events(make_events_df(spark, loser, winner, winner, loser))
    ) == [winner]


def test_cleaning_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dataset
):
    bronze_df = Dataset(spark, awkward_dataset).bronze
    shuffled_df = (
        bronze_df.union(bronze_df).repartition(7).sortWithinPartitions(F.rand(1))
    )
    assert collect_tuples(clean_events(shuffled_df)) == collect_tuples(
        clean_events(bronze_df)
    )
    assert collect_tuples(quarantine_rows(shuffled_df)) == collect_tuples(
        quarantine_rows(bronze_df)
    )


def test_quarantine_id_hashes_canonical_string_with_utc_timestamp(spark):
    record = make_event(
        " E1", None, event_timestamp=at_hour(1) + timedelta(milliseconds=120)
    )
    hash_input = (
        "E1||BOOKING_CREATED||2025-03-03 01:00:00.12||<null>||ZZ1||AAA||BBB||2025-06-01"
        "||1||10.00||EUR||kiosk||a.json"
    )
    ids = values(quarantine_rows(make_events_df(spark, record)), "quarantine_id")
    assert ids == [sha256(hash_input.encode()).hexdigest()]


def test_invalid_record_is_quarantined_once_per_file(spark):
    events_df = make_events_df(
        spark,
        make_event(currency="USD"),
        make_event(currency="usd ", loaded=200),
        make_event(currency="USD", _source_file="b.json"),
        make_event(),
    )
    assert collect_tuples(
        quarantine_rows(events_df), "_source_file", "_ingested_at", "failed_rules"
    ) == [
        ("a.json", at_hour(200), ["currency_is_eur"]),
        ("b.json", at_hour(100), ["currency_is_eur"]),
    ]
