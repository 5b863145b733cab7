"""Tests for the DataFrame upsert, merge key validation and underlying joins."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.operators.joins import join_summaries, semi_join, anti_join, skew_join
from eventmart.operators.merge import (
    DELETE_FLAG_COLUMN,
    MergeKeyError,
    merge,
    require_merge_key,
)
from tests.builders import make_df, collect_tuples

SCHEMA = "value int, id int"
nullable_small_ints = st.integers(0, 5) | st.none()
keyed_values = st.dictionaries(st.integers(0, 7), nullable_small_ints, min_size=3)


def create_keyed_df(spark, value_by_id):
    return make_df(spark, "id int, value int", *value_by_id.items())


@given(
    stored=st.lists(st.tuples(nullable_small_ints, nullable_small_ints), min_size=8),
    new=keyed_values,
)
def test_merge_updates_all_matches_inserts_new_keys_and_is_idempotent(
    spark, stored, new
):
    expected = Counter((new.get(key, value), key) for value, key in stored)
    expected.update((new[key], key) for key in new.keys() - {key for _, key in stored})

    merged_once = collect_tuples(
        merge(make_df(spark, SCHEMA, *stored), create_keyed_df(spark, new), ["id"])
    )
    merged_twice = collect_tuples(
        merge(make_df(spark, SCHEMA, *merged_once), create_keyed_df(spark, new), ["id"])
    )
    assert Counter(merged_once) == Counter(merged_twice) == expected


@given(stored=keyed_values, new=keyed_values)
def test_merge_with_unique_keys_matches_dict_update(spark, stored, new):
    merged_df = merge(
        create_keyed_df(spark, stored), create_keyed_df(spark, new), ["id"]
    )
    assert collect_tuples(merged_df) == sorted((stored | new).items())


def test_composite_key_matches_on_all_columns(spark):
    schema = "a int, note string, b int"
    target_df = make_df(spark, schema, (1, "old", 1), (1, "old", 2))
    merged_df = merge(
        target_df, make_df(spark, schema, (1, "new", 2), (2, "new", 1)), ["a", "b"]
    )
    assert collect_tuples(merged_df) == [(1, "new", 2), (1, "old", 1), (2, "new", 1)]


def test_merge_rejects_mismatched_columns(spark):
    with pytest.raises(ValueError, match="extra, value"):
        merge(make_df(spark, SCHEMA), make_df(spark, "id int, extra int"), ["id"])


@pytest.mark.parametrize(
    ("key", "ids", "deduplicated", "expected"),
    [
        ("other", [1], True, ("MISSING_KEY", None, None)),
        ("id", [None, None, 1, 1, 1], False, ("NULL_KEY", 2, 1)),
        ("id", [None, 1], True, ("NULL_KEY", 1, 0)),
        ("id", [1, 1, 1, 2], False, ("REPEATED_KEY", 0, 1)),
    ],
)
def test_merge_key_validation_reports_reason_and_counts(
    spark, key, ids, deduplicated, expected
):
    updates_df = make_df(spark, SCHEMA, *((0, row_id) for row_id in ids))
    with pytest.raises(MergeKeyError, match=rf"\({key}\)") as exc_info:
        require_merge_key(updates_df, [key], deduplicated)
    error = exc_info.value
    assert (error.reason, error.null_key_rows, error.repeated_keys) == expected


def test_ordered_merge_upserts_only_new_keys_and_higher_order_values(spark):
    target_df = create_keyed_df(spark, {1: 5, 2: 5, 3: 5, 4: None, 6: 0, 7: 1})
    updates_df = create_keyed_df(spark, {1: 4, 2: 5, 3: 6, 4: 0, 5: None, 7: None})
    merged_df = merge(target_df, updates_df, ["id"], order=["value"])
    assert dict(collect_tuples(merged_df)) == {
        1: 5,
        2: 5,
        3: 6,
        4: 0,
        5: None,
        6: 0,
        7: 1,
    }


def test_delete_flag_removes_all_rows_for_key(spark):
    target_df = make_df(spark, "id int, value int", (1, 5), (1, 6), (2, 5), (None, 5))
    updates_df = create_keyed_df(spark, {1: 0, 2: 7, 3: 0}).withColumn(
        DELETE_FLAG_COLUMN, F.col("value") == 0
    )
    assert collect_tuples(merge(target_df, updates_df, ["id"])) == [(None, 5), (2, 7)]


def test_skew_joins_match_standard_joins_with_mixed_numeric_key_types(spark):
    left_df = make_df(spark, SCHEMA, (7, 1), (7, 1), (8, 2), (9, None))
    right_df = make_df(
        spark, "id bigint, name string", (1, "one"), (None, "none"), (2**40, "huge")
    )

    assert collect_tuples(skew_join(left_df, right_df, ["id"])) == [(7, 1, "one")] * 2
    assert collect_tuples(semi_join(left_df, right_df, ["id"])) == [(7, 1)] * 2
    assert collect_tuples(
        semi_join(left_df, left_df.where("value > 7"), ["id", "value"])
    ) == [(8, 2)]
    assert collect_tuples(anti_join(left_df, right_df, ["id"])) == [(8, 2), (9, None)]


@pytest.mark.parametrize("heavy_keys", [0, 2, 100])
def test_join_summaries_matches_inner_join_regardless_of_join_strategy(
    spark, heavy_keys
):
    df = make_df(spark, SCHEMA, *enumerate([1, 1, 1, 2, 2, 3, 3, 4, 4, 5, None, None]))
    summaries_df = (
        df.groupBy("id")
        .agg(F.count("*").alias("size"), F.sum("value"))
        .where("size > 1")
    )

    joined_df = join_summaries(df, summaries_df, "id", "size", heavy_keys)
    assert collect_tuples(joined_df) == collect_tuples(
        df.join(summaries_df, "id").select(joined_df.columns)
    )
