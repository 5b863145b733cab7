"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.measures import zero_if_null, total
from eventmart.session import materialize

# Maximum number of summaries to broadcast. Any other key has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 24


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the per-row broadcast size of the columns in bytes, accounting for long strings."""
    byte_lengths = (
        zero_if_null(F.octet_length(F.col(name).cast("string"))) for name in columns
    )
    return sum(length + BYTES_PER_FIELD for length in byte_lengths)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and return whether they are small enough to broadcast."""
    return (
        rows.agg(total(estimate_row_bytes(rows.columns))).first()[0] <= BROADCAST_BYTES
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to a much larger table.

    The lookup is broadcast if it is small enough, which avoids shuffling the larger table.
    Otherwise a regular join is used, and adaptive query execution (AQE) splits skewed partitions.
    """
    materialized = materialize(rows)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split hot keys in ``left``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    operator relies on the join's partitioning. Grouping by the key just before or after the join
    silently disables that optimization. Adding the key's hash to the join key forces dedicated
    shuffles. A small side is still broadcast based on its runtime size.

    The result has the left columns in their original order, then the remaining right columns.
    """
    key_hash = _key_hash(left, key)
    joined = left.withColumn("_spread", key_hash).join(
        right.withColumn("_spread", key_hash), ["_spread", *key], how
    )
    right_columns = [
        name for name in joined.columns if name not in ("_spread", *left.columns)
    ]
    return joined.select(*left.columns, *right_columns)


def join_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    key: str,
    size: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join rows to their group's single summary, whose ``size`` column is its row count.

    The counts identify hot keys up front. Summaries of the ``max_hot_keys`` largest groups are
    broadcast, and their rows are salted by input partition to stay distributed. All other groups
    use a shuffle join, so the result is exact. That includes groups whose summary exceeds its share
    of ``BROADCAST_BYTES``.
    """
    values = F.struct(*(name for name in summaries.columns if name != key))
    materialized = materialize(summaries)
    summary_structs = materialized.select(key, values.alias("_light"))
    broadcastable = materialized.where(
        estimate_row_bytes(materialized.columns)
        <= BROADCAST_BYTES // max(max_hot_keys, 1)
    )
    largest_groups = broadcastable.orderBy(F.desc(size), key).limit(max_hot_keys)
    hot_summaries = largest_groups.select(key, values.alias("_heavy"))

    key_hash = _key_hash(rows, [key])
    salt = F.when(F.isnull("_heavy"), key_hash).otherwise(F.spark_partition_id())
    joined = (
        rows.join(F.broadcast(hot_summaries), key, "left")
        .withColumn("_spread", salt)
        .join(summary_structs.withColumn("_spread", key_hash), ["_spread", key], "left")
        .withColumn("_summary", F.coalesce("_heavy", "_light"))
    )
    return joined.where(F.isnotnull("_summary")).select(*rows.columns, "_summary.*")


def semi_join(
    rows: DataFrame, included_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is in ``included_keys``, which should have no hot keys."""
    return skew_join(rows, included_keys.select(*key), key, "left_semi")


def anti_join(
    rows: DataFrame, excluded_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``excluded_keys``."""
    return skew_join(rows, excluded_keys.select(*key).distinct(), key, "left_anti")


def _key_hash(reference_df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key using ``reference_df``'s types, since equal keys need equal types to match."""
    return F.xxhash64(
        *(F.col(name).try_cast(reference_df.schema[name].dataType) for name in key)
    )
