"""Tests for data quality checks: violation counts and failure reporting."""

import pytest
from pyspark.sql import functions as F

from eventmart import sizing
from eventmart.operators.checks import (
    DataQualityError,
    ForeignKey,
    NonNegative,
    NotEmpty,
    NotNull,
    Unique,
    build_check_report,
    enforce,
)
from eventmart.session import materialize
from tests.builders import make_df, collect_tuples, values


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "sales": make_df(
            spark,
            "shop string, item int, units int, price double",
            ("a", 1, 0, float("nan")),
            ("a", 2, -1, -1.0),
            ("a", 2, None, -1.0),
            (None, None, None, None),
            (None, 1, 1, -0.0),
        ),
        "stock": make_df(
            spark, "store string, sku bigint", ("a", 1), ("a", 1), ("b", 2), (None, 1)
        ),
        "nothing": make_df(spark, "id int"),
    }


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (NotEmpty("sales"), 0),
        (NotEmpty("nothing"), 1),
        (NotNull("sales", ["shop", "item", "units"]), 3),
        (NotNull("nothing", ["id"]), 0),
        (NonNegative("sales", ["units", "price"]), 2),
        (Unique("sales", ["shop"]), 2),
        (Unique("sales", ["shop", "item"]), 1),
        (ForeignKey("sales", ["shop"], "stock", ["store"]), 1),
        (ForeignKey("sales", ["shop", "item"], "stock", ["store", "sku"]), 3),
        (ForeignKey("sales", ["item"], "nothing", ["id"]), 3),
        (ForeignKey("sales", ["units"], "sales", ["item"]), 3),
    ],
    ids=repr,
)
def test_check_reports_expected_violation_count(tables, check, violations):
    assert values(build_check_report(tables, [check]), "violation_count") == [
        violations
    ]


def test_enforce_raises_for_first_failure_and_reports_all_checks(tables):
    checks = [NotEmpty("sales"), Unique("sales", ["shop", "item"]), NotEmpty("nothing")]
    with pytest.raises(
        DataQualityError, match=r"sales has 1 .*\(shop, item\)"
    ) as exc_info:
        enforce(tables, checks)

    assert exc_info.value.check_number == 2
    assert collect_tuples(exc_info.value.report) == [
        (1, "sales", "not_empty", 0, True, False),
        (2, "sales", "unique", 1, False, True),
        (3, "nothing", "not_empty", 1, False, False),
    ]


def test_large_table_check_is_split_into_small_tasks(spark, monkeypatch):
    keys = materialize(
        spark.range(50_000).select(F.xxhash64(F.col("id") % 49_997).alias("key"))
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", 20_000)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small tasks")
    try:
        with pytest.raises(DataQualityError, match="3 repeated"):
            enforce({"keys": keys}, [Unique("keys", ["key"])])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small tasks"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= 20


def test_foreign_key_rejects_mismatched_column_counts():
    with pytest.raises(ValueError, match="Cannot pair"):
        ForeignKey("sales", ["shop", "item"], "stock", ["store"])
