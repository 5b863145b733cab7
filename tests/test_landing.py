"""Tests for reading and ingesting JSON Lines files."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventmart.audits.landing import audit_json_parsing
from eventmart.audits.loads import compute_arrival_completeness, summarize_loaded_files
from eventmart.bookings.events import STRICTER_RULES
from eventmart.bookings.schema import (
    EVENT_FIELDS,
    LANDING_LINE_SCHEMA,
    STORED_EVENT_SCHEMA,
)
from eventmart.plans.stages import ingest_bronze
from eventmart.sources.landing import read_landing, with_load_time
from tests.builders import (
    at_hour,
    write_landing_file,
    make_event,
    make_events_df,
    delete_last_commit,
    make_df,
    collect_records,
    collect_tuples,
    values,
)

# Synthetic input lines mapped to their expected non-null fields.
EXPECTED_FIELDS_BY_LINE = {
    '{"event_id": " e1 ", "unknown": {"amount": 1}, "Currency": "EUR"}': {
        "event_id": " e1 "
    },
    '\N{BYTE ORDER MARK}{"event_id": "E1"}': {"event_id": "E1"},
    '{"event_id": 42, "booking_id": null}': {"event_id": "42"},
    '{"amount": 1.005, "passenger_count": 2.0}': {"amount": Decimal("1.01")},
    '{"amount": -1.005, "passenger_count": 2147483648}': {"amount": Decimal("-1.01")},
    '{"amount": 99999999.995, "passenger_count": -3}': {"passenger_count": -3},
    '{"amount": {"a": [1]}, "passenger_count": "two", "currency": "EUR"}': {
        "currency": "EUR"
    },
    '{"departure_date": "2024-02-29", "event_timestamp": "10:30"}': {
        "departure_date": date(2024, 2, 29)
    },
    '{"departure_date": "2025-02-29", "event_timestamp": "2025-03-03T01:00:00.000001+02:00"}': {
        "event_timestamp": datetime(2025, 3, 2, 23, 0, 0, 1, tzinfo=UTC)
    },
    '{"event_id": "E1", "booking_id": "B': {},
    '{"event_id": "E1", "passenger_count": 1': {},
    "{'event_id': 'E1'}": {},
    "no JSON at all": {},
    "null": {},
}


def test_invalid_value_nulls_field_and_malformed_line_nulls_row(spark, landing):
    write_landing_file(landing, "odd.json", "", *EXPECTED_FIELDS_BY_LINE, " \t")
    rows = collect_records(read_landing(spark, str(landing)).select(*EVENT_FIELDS))
    assert [{k: v for k, v in row.items() if v is not None} for row in rows] == [
        *EXPECTED_FIELDS_BY_LINE.values()
    ]


def test_audit_flags_lines_that_reader_cannot_parse(spark):
    lines_df = make_df(
        spark,
        LANDING_LINE_SCHEMA,
        *((line, 1, at_hour(0), line) for line in EXPECTED_FIELDS_BY_LINE),
    )
    malformed_lines = values(
        audit_json_parsing(lines_df).where("broken_lines = 1"), "source_file"
    )
    assert malformed_lines == sorted(
        line for line, fields in EXPECTED_FIELDS_BY_LINE.items() if not fields
    )


def test_bom_only_line_is_malformed(spark):
    lines = (
        "\N{BYTE ORDER MARK}",
        "\N{BYTE ORDER MARK} \t",
        "\N{BYTE ORDER MARK}{}",
        " ",
    )
    lines_df = make_df(
        spark,
        LANDING_LINE_SCHEMA,
        *(("a", n, at_hour(0), line) for n, line in enumerate(lines, 1)),
    )
    assert collect_tuples(audit_json_parsing(lines_df)) == [("a", 4, 1, 2, 0, 1, 1)]


def test_epoch_milliseconds_are_parsed_as_seconds_and_fail_stricter_rules(
    spark, landing
):
    write_landing_file(
        landing, "a.json", '{"event_timestamp": 1767225600000, "flight_number": "ZZ1"}'
    )
    loaded_df = with_load_time(read_landing(spark, str(landing)))
    result_df = loaded_df.select(
        F.year("event_timestamp"), STRICTER_RULES.failure_text()
    )
    assert collect_tuples(result_df) == [(57971, "not_dated_after_loading")]


def test_completeness_is_reported_only_for_fully_observed_windows(spark):
    def make_loaded_event(event_id, event_day, load_day):
        return make_event(event_id, hour=24 * event_day, loaded=24 * load_day)

    before_first_load = make_loaded_event("E1", -7, 0)
    recent = make_loaded_event("E2", 7, 9)
    observed = (
        make_loaded_event("E3", 0, 1),
        make_loaded_event("E4", 6, 9),
        make_loaded_event("E3", 0, 9),
    )
    future_dated = make_loaded_event("E5", 5, 2), make_loaded_event("E6", 700, 9)
    bronze_df = make_events_df(
        spark, before_first_load, recent, *observed, *future_dated
    )
    assert [
        row[1:]
        for row in collect_tuples(compute_arrival_completeness(bronze_df, [1, 3, 4]))
    ] == [
        *((wait_days, 1, 0, 0, False, None) for wait_days in (1, 3, 4)),
        (1, 2, 1, 1, True, 0.5),
        (3, 2, 1, 2, True, 1.0),
        (4, 2, 1, 2, False, None),
        *(
            (wait_days, 1, 0, int(wait_days > 1), False, None)
            for wait_days in (1, 3, 4)
        ),
        *((wait_days, 0, 1, 0, False, None) for wait_days in (1, 3, 4)),
    ]


def test_glob_filters_files_and_source_paths_are_not_url_encoded(spark, landing):
    write_landing_file(landing, "a b+é%20.json", make_event("E1"))
    write_landing_file(landing, "other.txt", make_event("E2"))
    landing_df = read_landing(spark, f"{landing}/*.json")
    assert collect_tuples(landing_df, "event_id", "_source_file") == [
        ("E1", f"file:{landing}/a b+é%20.json")
    ]


def test_each_file_is_ingested_once_regardless_of_modification_time(
    warehouse, landing, checkpoint
):
    run_start_times = []

    def run_ingestion():
        run_start_times.append(datetime.now(UTC))
        return ingest_bronze(
            warehouse, str(landing), checkpoint, "bronze", files_per_batch=1
        )

    assert run_ingestion() == {"bronze": 0}
    assert warehouse.read("bronze").schema == STORED_EVENT_SCHEMA
    write_landing_file(landing, "a.json", make_event(), make_event(), "broken")
    write_landing_file(landing, "b.json", make_event())
    assert run_ingestion() == run_ingestion() == {"bronze": 4}
    write_landing_file(landing, "c.json", make_event())
    os.utime(landing / "c.json", (86_400, 86_400))
    assert run_ingestion() == {"bronze": 5}

    bronze_df = warehouse.read("bronze")
    assert len(set(values(bronze_df, "_ingested_at"))) == 2
    assert [
        row[1:]
        for row in collect_tuples(summarize_loaded_files(bronze_df, run_start_times))
    ] == [
        (2, 3, 1),
        (2, 1, 0),
        (4, 1, 0),
    ]


def test_files_with_glob_characters_or_in_subdirectories_are_read_once(
    spark, warehouse, landing, checkpoint
):
    (landing / "day=1").mkdir()
    file_names = [
        "plain.json",
        "copy[1].json",
        "{a,b}*?.json",
        "back\\slash.json",
        "day=1/plain.json",
    ]
    for file_name in file_names:
        write_landing_file(landing, file_name, make_event(file_name))

    ingest_bronze(warehouse, str(landing), checkpoint, "bronze")
    assert values(warehouse.read("bronze"), "event_id") == sorted(file_names)
    assert values(read_landing(spark, str(landing)), "event_id") == sorted(file_names)


def test_batch_written_but_not_checkpointed_is_not_duplicated(
    warehouse, landing, checkpoint
):
    write_landing_file(landing, "a.json", make_event("E1"))
    ingest_bronze(warehouse, str(landing), checkpoint, "bronze")
    delete_last_commit(Path(checkpoint))

    write_landing_file(landing, "b.json", make_event("E2"))
    ingest_bronze(warehouse, str(landing), checkpoint, "bronze")
    assert values(warehouse.read("bronze"), "event_id") == ["E1", "E2"]


def test_ingestion_rejects_mismatched_checkpoint(warehouse, landing, checkpoint):
    write_landing_file(landing, "a.json", make_event())
    ingest_bronze(warehouse, str(landing), checkpoint, "bronze")
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest_bronze(warehouse, str(landing), f"{checkpoint}-mistyped", "bronze")
