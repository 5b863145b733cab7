"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from eventmart.bookings import events, star, state
from eventmart.operators import history, joins
from eventmart.operators.joins import join_summaries, materialize_lookup, skew_join
from eventmart.plans import stages
from eventmart.reports.queries import route_performance
from eventmart.session import overridden
from eventmart.sources.dataset import Dataset, stream_events
from eventmart.sources.parquet import ParquetTables
from eventmart.streaming import bookings, cleaning
from eventmart.streaming.runner import StreamRunner, await_queries

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def data(spark, sample_dataset):
    return Dataset(spark, sample_dataset)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    return spark.range(0, 32_000, numPartitions=16).select(
        key.alias("key"), F.md5(F.hex("id"))
    )


def get_max_partition_size(df):
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_route_report_pushes_down_filters_and_prunes_columns(
    spark, sample_dataset, plan_of
):
    plan = plan_of(route_performance(spark, sample_dataset), "formatted")
    assert "EqualTo(booking_status,ACTIVE)" in plan
    assert not re.search("booking_id|booking_channel|month_name", plan)


def test_bronze_to_facts_uses_two_shuffles_with_partial_limits_and_no_join(
    data, plan_of
):
    plan = plan_of(
        star.fact_rows(state.get_current_state(events.clean_events(data.bronze)))
    )
    limited_shuffles = re.findall(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
    assert plan.count("Exchange") == len(limited_shuffles) == 2
    assert not re.search("Join|Python", plan)


def test_null_checks_on_derived_keys_need_no_file_scan(data, plan_of):
    bookings_df = state.get_current_state(data.silver)
    for key, updates_df in {
        "event_id": events.clean_events(data.bronze),
        "quarantine_id": events.quarantine_rows(data.bronze),
        "date_key": star.build_dim_date(bookings_df),
        "flight_key": star.build_dim_flight(bookings_df),
    }.items():
        assert "FileScan" not in plan_of(updates_df.where(F.isnull(key)))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the last DataFrame written to each table."""
    plans, original_write = {}, ParquetTables._write

    def recording_write(self, table, df, *layout):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        original_write(self, table, df, *layout)

    monkeypatch.setattr(ParquetTables, "_write", recording_write)
    return plans


def assert_bucketed_join_has_no_shuffle(plan):
    from_join_to_scan = plan[: plan.index("Bucketed: true")].rpartition("Join")[2]
    assert "Exchange" not in from_join_to_scan


def test_build_gold_does_not_shuffle_target_tables(
    spark, awkward_dataset, written_plans
):
    warehouse = Dataset(spark, awkward_dataset).sandbox("silver_events")
    with overridden(spark, NO_BROADCAST):
        for _ in range(2):
            stages.build_gold(warehouse, "silver_events", "dates", "flights", "facts")
    for table in ("dates", "flights", "facts"):
        assert_bucketed_join_has_no_shuffle(written_plans[table])


def test_current_bookings_are_bucketed_without_extra_shuffle(
    spark, awkward_dataset, written_plans
):
    warehouse = Dataset(spark, awkward_dataset).sandbox("silver_events")
    with overridden(spark, NO_BROADCAST):
        for _ in range(2):
            stages.build_gold(warehouse, "silver_events", "dates", "flights", "facts")
    plan = written_plans["facts"]
    assert "Exchange" not in plan[: plan.index("InMemoryRelation")]
    assert all(".zstd." in file for file in warehouse.read("facts").inputFiles())


@pytest.mark.parametrize(
    "job", [cleaning.start_silver_upsert, bookings.start_route_report]
)
def test_micro_batch_does_not_shuffle_target_tables(
    spark, warehouse, awkward_dataset, written_plans, job
):
    input_dir = f"{warehouse.root}/inbox"
    runner = StreamRunner(f"{warehouse.root}/checkpoint")
    for _ in range(2):
        Dataset(spark, awkward_dataset).silver.write.parquet(input_dir, mode="append")
        with overridden(spark, NO_BROADCAST):
            query = job(
                stream_events(spark, input_dir), warehouse, "one", "other", runner
            )
        await_queries(query)
    for table in ("one", "other"):
        assert_bucketed_join_has_no_shuffle(written_plans[table])


def test_affected_bookings_are_filtered_before_window(spark, data, plan_of):
    with overridden(spark, NO_BROADCAST):
        affected_ids_df = data.bronze.select("booking_id").distinct()
        plan = plan_of(
            state.get_current_state_for_bookings(affected_ids_df, data.silver)
        )
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_sliced_booking_versions_compute_first_window_once(
    spark, data, plan_of, monkeypatch
):
    monkeypatch.setattr(history, "MIN_SLICE_ROWS", 100)
    versions_df = state.build_booking_versions(data.silver)
    assert plan_of(versions_df).count("Exchange hashpartitioning") == 1
    assert not set(versions_df.inputFiles()) & set(data.silver.inputFiles())


def test_broadcast_respects_size_limit(spark, skewed, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    with overridden(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        for width, within_limit in ((10, True), (2_000, False)):
            hot_key_df = skewed.where("key < 0").groupBy("key").count()
            hot_key_df = hot_key_df.withColumn("note", F.lit("x" * width))
            assert (
                "Broadcast"
                in plan_of(skewed.join(materialize_lookup(hot_key_df), "key"))
            ) == within_limit
            joined_df = join_summaries(skewed, hot_key_df, "key", "count", 1).drop(
                "note"
            )
            assert (get_max_partition_size(joined_df) < 6_000) == within_limit


def test_join_summaries_avoids_partition_skew_without_aqe(spark, skewed):
    with overridden(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        counts_df = skewed.groupBy("key").count()
        assert get_max_partition_size(skewed.join(counts_df, "key")) > 16_000
        assert (
            get_max_partition_size(join_summaries(skewed, counts_df, "key", "count", 1))
            < 6_000
        )


def test_skew_join_lets_aqe_split_hot_key_when_joining_an_aggregate(spark, skewed):
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, {**NO_BROADCAST, **aqe_settings}):
        counts_df = skewed.groupBy("key").count()
        assert get_max_partition_size(skewed.join(counts_df, "key")) > 16_000
        assert get_max_partition_size(skew_join(skewed, counts_df, ["key"])) < 6_000
