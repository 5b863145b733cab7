"""End-to-end CLI tests that invoke commands as a scheduler would."""

import pytest

from eventmart.cli import main
from tests.builders import (
    write_landing_file,
    make_event,
    make_events_df,
    collect_tuples,
    values,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        exit_code = main([*map(str, args), "--warehouse", warehouse.root])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_stages_run_individually_and_populate_reports(
    spark, run, landing, checkpoint, tmp_path
):
    write_landing_file(
        landing,
        "a.json",
        make_event("E1", "B1"),
        make_event("E2", "B2", currency="EURO"),
    )
    ingest_args = "--landing", landing, "--checkpoint", checkpoint

    assert run("ingest-bronze", *ingest_args, "--bronze", "raw") == (
        0,
        "raw: 2 row(s)\n",
    )
    assert "quarantined_events: 1 row(s)" in run("build-silver", "--bronze", "raw")[1]
    assert run("replay-quarantine") == (0, "Recovered 1 event(s)\n")
    assert "fact_booking: 2 row(s)" in run("build-gold")[1]
    assert run("validate-gold") == (0, "All 14 checks passed\n")
    assert run("build-history") == (0, "booking_history: 2 row(s)\n")
    assert "AAA-BBB" in run("route-report")[1]

    sql_file = tmp_path / "revenue.sql"
    sql_file.write_text(
        "SELECT max(year), sum(amount) FROM fact_booking NATURAL JOIN dim_date;"
    )
    assert run("sql", sql_file, "--output", tmp_path / "answer") == (0, "")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [(2025, 20)]


def test_failed_check_exits_nonzero_until_gold_is_repaired(run, landing, checkpoint):
    write_landing_file(
        landing,
        "a.json",
        make_event("E1", "B1"),
        make_event("E2", "B2", flight_number=None),
    )
    exit_code, output = run("refresh", "--landing", landing, "--checkpoint", checkpoint)
    assert exit_code == 1 and "Check 5 failed: dim_flight" in output

    assert run("repair-gold")[0] == run("validate-gold")[0] == 0


def test_rebuild_applies_new_rule_to_existing_events(spark, run, warehouse):
    existing_df = make_events_df(
        spark, make_event("E1"), make_event("E2", hour=1, flight_number=None)
    )
    for table in ("bronze_events", "silver_events"):
        warehouse.replace(table, existing_df)

    assert run("rebuild", "--rule", "flown", "flight_number > ''")[0] == 0
    assert values(warehouse.read("quarantined_events"), "event_id") == ["E2"]
    assert values(warehouse.read("fact_booking"), "current_event_id") == ["E1"]
    assert run("build-gold")[0] == run("validate-gold")[0] == 0


def test_custom_rule_quarantines_invalid_event_before_gold(run, landing, checkpoint):
    write_landing_file(
        landing,
        "a.json",
        make_event("E1", "B1"),
        make_event("E2", "B2", flight_number=None),
    )
    ingest_args = "--landing", landing, "--checkpoint", checkpoint
    exit_code, output = run(
        "refresh",
        "--incremental",
        *ingest_args,
        "--rule",
        "flown",
        "flight_number > ''",
    )
    assert exit_code == 0 and "quarantined_events: 1 row(s)" in output


def test_stream_reads_from_bronze_table(run, warehouse, landing, checkpoint, tmp_path):
    write_landing_file(landing, "a.json", make_event("E1"), make_event("E1"))
    run("ingest-bronze", "--landing", landing, "--checkpoint", checkpoint)
    run(
        "stream",
        "silver",
        "--source",
        "bronze_events",
        "--checkpoint",
        tmp_path / "stream",
    )
    assert values(warehouse.read("silver_events"), "event_id") == ["E1"]


def test_stream_reads_from_inbox_directory(spark, run, warehouse, checkpoint, tmp_path):
    inbox = str(tmp_path / "inbox")
    for event in (make_event("E1"), make_event("E2", kind="CANCELLED", hour=1)):
        make_events_df(spark, event).write.parquet(inbox, mode="append")
        run(
            "stream",
            "current-state",
            "--inbox",
            inbox,
            "--into",
            "t",
            "--checkpoint",
            checkpoint,
        )

    assert collect_tuples(warehouse.read("t"), "booking_status", "event_count") == [
        ("CANCELLED", 2)
    ]


def test_stream_reads_from_pipeline_change_feed(
    run, warehouse, landing, checkpoint, tmp_path
):
    write_landing_file(landing, "a.json", make_event("E1"), make_event("E1"))
    run("stream-chain", "--landing", landing, "--checkpoint", checkpoint)
    run(
        "stream",
        "route-report",
        "--source",
        "event_changes",
        "--checkpoint",
        tmp_path / "report",
    )
    assert values(warehouse.read("route_report"), "active_booking_count") == [1]


def test_add_field_withdraw_and_archive_commands(run, landing, checkpoint):
    write_landing_file(landing, "a.json", make_event("E1", "B1"))
    write_landing_file(landing, "b.json", make_event("E2", "B2"))
    run("refresh", "--landing", landing, "--checkpoint", checkpoint)

    assert (
        "fact_booking_archive: 0 row(s)" in run("archive", "--before", "2020-01-01")[1]
    )
    assert (
        "fact_booking: 2 row(s)"
        in run("add-field", "seat", "string", "--landing", landing)[1]
    )
    assert (
        "fact_booking: 2 -> 1 row(s)"
        in run("withdraw", "--file", f"file:{landing}/b.json")[1]
    )
    assert (
        "fact_booking_archive: 1 row(s)" in run("archive", "--before", "2026-01-01")[1]
    )


def test_query_runs_on_dataset_directory(spark, awkward_dataset, capsys):
    assert main(["query", "layer_reconciliation", "--dataset", awkward_dataset]) == 0
    assert "bookings_without_fact" in capsys.readouterr().out
