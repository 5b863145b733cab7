"""Tests for intermediate result storage, session settings and concurrent steps."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from eventmart.session import (
    SHARED_FOLDER_SETTING,
    IterationState,
    cached,
    materialize,
    new_run_folder,
    overridden,
    run_concurrently,
    shared_folder,
)
from eventmart.streaming.runner import LOCAL_CHECKPOINT_SETTINGS, StreamRunner
from tests.builders import values


def make_fake_cluster_session(settings):
    """Return a mock cluster session with no checkpoint directory set."""
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_defaults_apply_without_overriding_explicit_settings(spark):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"


def test_cluster_uses_configured_shared_folder():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_run_folder(session).startswith("hdfs:///shared/run-")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_without_shared_folder_raises():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert values(materialized_df, "id") == [0, 1, 2, 3, 4]
    base_dirs = {
        Path(urlsplit(file).path).parents[1] for file in materialized_df.inputFiles()
    }
    assert base_dirs == {Path(urlsplit(shared_folder(spark)).path)}


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    files = [Path(urlsplit(file).path) for file in first_df.inputFiles()]
    assert values(state.advance(first_df.selectExpr("id + 1 AS id")), "id") == [1, 2, 3]
    assert files and not any(file.exists() for file in files)


def test_stream_runner_keeps_checkpoint_checksums_enabled(spark, checkpoint):
    settings = StreamRunner(checkpoint)._settings(spark)
    assert not settings.keys() & LOCAL_CHECKPOINT_SETTINGS.keys()


def test_settings_are_restored_and_cache_is_released_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": "77", "eventmart.test": "on"}
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    df = spark.range(5)
    with pytest.raises(KeyError), overridden(spark, settings), cached(df):
        assert df.is_cached and spark.conf.get("eventmart.test") == "on"
        raise KeyError
    assert not df.is_cached
    assert {name: spark.conf.get(name, None) for name in settings} == original_settings


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
