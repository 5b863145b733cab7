"""Tests for flagging rows that match an ID list, as used for archiving."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventmart.operators import joins
from eventmart.operators.marks import BLOCK_ROWS, flag_matching_ids
from eventmart.session import materialize
from tests.builders import make_df, collect_tuples, values


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_flags_matching_rows_across_files_and_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    row_count = 3 * BLOCK_ROWS
    df = materialize(spark.range(0, row_count, numPartitions=2))
    flagged_df = flag_matching_ids(
        df, "listed", [(F.col("id"), spark.range(0, row_count, 7))]
    )
    assert collect_tuples(flagged_df) == [
        (row_id, row_id % 7 == 0) for row_id in range(row_count)
    ]


def test_flagging_in_memory_rows_preserves_duplicates_and_never_matches_nulls(spark):
    df = make_df(spark, "a int, b int", (1, 1), (1, 1), (2, 1), (2, 2), (None, None))
    ids_df = make_df(spark, "id int", (1,), (1,), (None,))
    assert collect_tuples(
        flag_matching_ids(df, "listed", [(F.col("a"), ids_df), (F.col("b"), ids_df)])
    ) == [
        (None, None, False),
        (1, 1, True),
        (1, 1, True),
        (2, 1, True),
        (2, 2, False),
    ]
