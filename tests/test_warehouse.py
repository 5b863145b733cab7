"""Tests for path-based and catalog Parquet tables."""

from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from eventmart.operators.merge import MergeKeyError
from eventmart.plans.stages import ingest_bronze
from eventmart.sources.folders import HadoopFileSystem
from eventmart.sources.parquet import (
    RETAINED_VERSIONS,
    ParquetCatalog,
    ParquetWarehouse,
)
from eventmart.sources.warehouse import Batch
from tests.builders import (
    write_landing_file,
    make_event,
    make_df,
    collect_tuples,
    values,
)

SCHEMA = "id bigint, note string"


@pytest.fixture
def namespace(spark):
    name = f"sales_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def list_table_dirs(warehouse, table):
    return sorted(path.name for path in Path(warehouse.root, table).iterdir())


def test_upsert_creates_table_and_merges_rows_by_key(spark, warehouse):
    warehouse.upsert("t", make_df(spark, SCHEMA, (1, "a"), (2, "a")), ["id"])
    snapshot_df = warehouse.read("t")
    warehouse.upsert(
        "t", make_df(spark, "note string, id int", (None, 2), ("b", 3)), ["id"]
    )
    warehouse.upsert("t", make_df(spark, SCHEMA), ["id"])

    reopened = ParquetWarehouse(spark, warehouse.root)
    assert collect_tuples(reopened.read("t")) == [(1, "a"), (2, None), (3, "b")]
    assert reopened.read("t").dtypes == snapshot_df.dtypes
    assert collect_tuples(snapshot_df) == [(1, "a"), (2, "a")]


def test_upsert_with_null_key_raises_and_writes_nothing(spark, warehouse):
    with pytest.raises(MergeKeyError):
        warehouse.upsert(
            "t", make_df(spark, SCHEMA, (None, "a")), ["id"], deduplicated=True
        )
    assert not Path(warehouse.root).exists()
    with pytest.raises(LookupError):
        warehouse.read("t")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", make_df(spark, SCHEMA, (1, "a")))
    failing_df = spark.range(9).withColumn(
        "note", F.raise_error(F.lit("task lost")).cast("string")
    )
    with pytest.raises(Exception, match="task lost"):
        warehouse.replace("t", failing_df)
    assert collect_tuples(warehouse.read("t")) == [(1, "a")]

    warehouse.upsert("t", make_df(spark, SCHEMA, (2, "b")), ["id"])
    assert collect_tuples(warehouse.read("t")) == [(1, "a"), (2, "b")]


def test_retention_deletes_only_old_versions_from_current_run(spark, warehouse):
    ParquetWarehouse(spark, warehouse.root).replace(
        "t", make_df(spark, SCHEMA, (0, "a"))
    )
    for row_id in range(1, RETAINED_VERSIONS + 3):
        warehouse.upsert(
            "t", make_df(spark, SCHEMA, (row_id, "b")), ["id"], deduplicated=True
        )
    assert list_table_dirs(warehouse, "t") == [
        "v1",
        "v4-2-by-id",
        "v5-2-by-id",
        "v6-2-by-id",
    ]
    assert values(warehouse.read("t"), "id") == [0, 1, 2, 3, 4, 5]


def test_upsert_handles_bucket_count_change_and_empty_table(spark, warehouse):
    for num_buckets, row_count in ((3, 0), (3, 40), (5, 30), (5, 20)):
        df = spark.range(row_count).withColumn("note", F.lit(str(row_count)))
        ParquetWarehouse(spark, warehouse.root, buckets=num_buckets).upsert(
            "t", df, ["id"]
        )
    assert (
        values(warehouse.read("t"), "note") == ["20"] * 20 + ["30"] * 10 + ["40"] * 10
    )


def test_append_recovers_from_partial_failure_and_is_idempotent(spark, warehouse):
    df = make_df(spark, SCHEMA, (1, "a"), (2, "b"))
    original_move = HadoopFileSystem.move_data_files

    def failing_move(self, source, target):
        if source.endswith("note=b"):
            raise OSError("storage outage")
        original_move(self, source, target)

    with patch.object(HadoopFileSystem, "move_data_files", failing_move), pytest.raises(
        OSError
    ):
        warehouse.append("t", df, Batch("job"), ["note"])
    for batch in (Batch("job"), Batch("job"), Batch("job", 1)):
        warehouse.append("t", df, batch, ["note"])
    assert values(ParquetWarehouse(spark, warehouse.root).read("t"), "note") == [
        "a",
        "a",
        "b",
        "b",
    ]


def test_upsert_preserves_duplicates_introduced_by_replace(spark, warehouse):
    warehouse.upsert("t", make_df(spark, SCHEMA, (1, "a")), ["id"])
    warehouse.replace("t", warehouse.read("t").union(warehouse.read("t")))
    warehouse.upsert("t", make_df(spark, SCHEMA, (1, "b")), ["id"])
    assert collect_tuples(warehouse.read("t")) == [(1, "b"), (1, "b")]


def test_upsert_does_not_assume_uniqueness_when_merge_key_changes(spark, warehouse):
    warehouse.upsert("t", make_df(spark, SCHEMA, (1, "a"), (2, "a")), ["id"])
    warehouse.upsert("t", make_df(spark, SCHEMA, (9, "a")), ["note"])
    assert collect_tuples(warehouse.read("t")) == [(9, "a"), (9, "a")]


def test_seeded_table_is_fully_persisted_on_first_write(spark, tmp_path):
    seed_tables = {"t": make_df(spark, SCHEMA, (1, "a"))}
    seeded_warehouse = ParquetWarehouse(spark, str(tmp_path), seed_tables)
    seeded_warehouse.upsert("t", make_df(spark, SCHEMA, (2, "b")), ["id"])
    assert ParquetWarehouse(spark, str(tmp_path)).row_counts("t") == {"t": 2}


def test_table_rejects_mixing_streaming_and_upserts(
    spark, warehouse, landing, checkpoint
):
    write_landing_file(landing, "a.json", make_event())
    ingest_bronze(warehouse, str(landing), checkpoint, "appended")
    with pytest.raises(ValueError, match="append-only"):
        warehouse.upsert("appended", warehouse.read("appended"), ["event_id"])

    warehouse.replace("replaced", warehouse.read("appended"), ["event_id"])
    with pytest.raises(ValueError, match="cannot feed a stream"):
        warehouse.read_stream("replaced")
    with pytest.raises(ValueError, match="kept by upserts"):
        ingest_bronze(warehouse, str(landing), f"{checkpoint}2", "replaced")


def test_catalog_recovers_from_interrupted_table_swap(spark, namespace):
    catalog = ParquetCatalog(spark)
    table = f"{namespace}.t"
    catalog.upsert(table, make_df(spark, SCHEMA, (1, "a")), ["id"])
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}{catalog.NEXT}")
    catalog.upsert(table, make_df(spark, SCHEMA, (2, "b")), ["id"])
    assert collect_tuples(spark.table(table)) == [(1, "a"), (2, "b")]
