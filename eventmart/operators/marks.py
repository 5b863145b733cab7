"""Flag the rows of a wide table that match a list of ids, without shuffling the full rows.

Only ids and file positions are shuffled. Matches are joined back as bitmaps with one bit per row,
which can still be broadcast when the id lists are far too large to be.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.frames import union_all
from eventmart.operators.joins import materialize_lookup
from eventmart.session import materialize

# The number of bits in a Spark bitmap.
BLOCK_ROWS = 32_768


def flag_matching_ids(
    df: DataFrame, flag_column: str, id_lookups: Sequence[tuple[Column, DataFrame]]
) -> DataFrame:
    """Add ``flag_column``, true where any id expression matches its paired single-column lookup.

    Null ids never match. Matches are computed once, however often the result is used. Falls back to
    a shuffle join if the bitmaps are too large to broadcast.
    """
    indexed = _with_position(df)
    file_ids = (
        indexed.select("_path")
        .distinct()
        .withColumn("_file", F.monotonically_increasing_id())
    )
    indexed = indexed.join(materialize_lookup(file_ids), "_path", "left")
    matches = union_all(
        indexed.select(id_column.alias("_id"), "_file", "_row").join(
            ids.toDF("_id"), "_id", "left_semi"
        )
        for id_column, ids in id_lookups
    )
    block = F.expr(f"_row div {BLOCK_ROWS}")
    bit = F.col("_row") % BLOCK_ROWS
    key = ["_file", "_block"]
    bit_positions = matches.select(
        "_file", block.alias("_block"), bit.alias("_bit")
    ).repartition(*key)
    bitmaps = bit_positions.groupBy(key).agg(
        F.bitmap_construct_agg("_bit").alias("_bitmap")
    )

    byte = F.substring("_bitmap", F.shiftright(bit, 3).cast("int") + 1, 1)
    is_set = F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    joined = indexed.withColumn("_block", block).join(
        materialize_lookup(bitmaps), key, "left"
    )
    return joined.select(*df.columns, is_set.alias(flag_column))


def _with_position(df: DataFrame) -> DataFrame:
    """Add each row's file path and row index, materializing first if file metadata is missing."""
    position_exprs = "_metadata.file_path AS _path", "_metadata.row_index AS _row"
    try:
        return df.selectExpr("*", *position_exprs)
    except AnalysisException:
        return materialize(df).selectExpr("*", *position_exprs)
