"""Tests that task count, rather than task size, scales with data volume."""

import pytest

from eventmart import sizing
from eventmart.plans.incremental import apply_delivery
from eventmart.plans.tables import TABLES
from eventmart.session import materialize, overridden, run_concurrently
from eventmart.sizing import (
    PARTITIONS_SETTING,
    SIZE_SETTINGS,
    current_partitions,
    small_tasks,
)
from tests.builders import make_event, make_events_df, values


def test_bucket_count_grows_with_table_size_and_does_not_shrink(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8_000)
    events = [make_event(f"E{n}", f"B{n}", hour=n) for n in range(1_000)]
    apply_delivery(warehouse, materialize(make_events_df(spark, *events)))
    file_counts = {
        name: len(warehouse.read(name).inputFiles())
        for name in (TABLES.silver, TABLES.facts)
    }
    assert min(file_counts.values()) > warehouse.buckets

    monkeypatch.undo()
    apply_delivery(
        warehouse, make_events_df(spark, make_event("E7", "B7", passenger_count=2))
    )
    for table, file_count in file_counts.items():
        assert len(warehouse.read(table).inputFiles()) == file_count
        assert values(warehouse.read(table), "passenger_count") == [1] * 999 + [2]


def test_outermost_small_tasks_takes_precedence_and_restores_settings_on_error(spark):
    def get_settings():
        return [
            spark.conf.get(name, None) for name in (PARTITIONS_SETTING, *SIZE_SETTINGS)
        ]

    def get_nested_partitions():
        with small_tasks(spark, 9):
            return current_partitions(spark)

    with overridden(spark, {SIZE_SETTINGS[0]: "1k"}):
        original_settings = get_settings()
        with pytest.raises(KeyError), small_tasks(spark, 5):
            assert run_concurrently(
                spark, get_nested_partitions, get_nested_partitions
            ) == [5, 5]
            assert get_settings() == ["5", "1024", str(sizing.TASK_BYTES)]
            raise KeyError
        assert get_settings() == original_settings and current_partitions(spark) == 0
