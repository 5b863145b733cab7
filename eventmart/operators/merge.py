"""Upsert by key as a DataFrame transformation, and merge key validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.measures import total
from eventmart.operators.checks import any_null

# Optional column in the updates. When true, the key is deleted from the target.
DELETE_FLAG_COLUMN = "_removed"


class MergeKeyError(ValueError):
    """The merge key does not uniquely identify the rows of an upsert.

    ``reason`` is MISSING_KEY, NULL_KEY or REPEATED_KEY. The counts are None for MISSING_KEY.
    """

    def __init__(
        self,
        key: Sequence[str],
        reason: str,
        detail: str,
        null_key_rows: int | None = None,
        repeated_keys: int | None = None,
    ) -> None:
        super().__init__(f"Cannot merge on ({', '.join(key)}): {detail}")
        self.reason = reason
        self.null_key_rows = null_key_rows
        self.repeated_keys = repeated_keys


def require_merge_key(
    updates: DataFrame, key: Sequence[str], deduplicated: bool = False
) -> None:
    """Raise :class:`MergeKeyError` unless ``key`` is present, non-null and unique.

    Finding duplicates requires a shuffle. Updates already ``deduplicated`` by this key are only
    checked for nulls, with a filter that Spark pushes below the deduplication.
    """
    if not key or not set(key) <= set(updates.columns):
        raise MergeKeyError(
            key, "MISSING_KEY", f"the updates have {', '.join(updates.columns)}"
        )
    has_null_key = any_null(key)
    if deduplicated and updates.where(has_null_key).isEmpty():
        return
    row_count = F.col("_rows")
    key_counts = updates.groupBy(*key).agg(F.count("*").alias("_rows"))
    violations = key_counts.agg(
        total(F.when(has_null_key, row_count)),
        F.count_if(~has_null_key & (row_count > 1)),
    )
    null_count, duplicate_count = violations.first()
    if null_count:
        raise MergeKeyError(
            key, "NULL_KEY", f"null in {null_count} row(s)", null_count, duplicate_count
        )
    if duplicate_count:
        raise MergeKeyError(
            key,
            "REPEATED_KEY",
            f"{duplicate_count} value(s) repeat",
            null_count,
            duplicate_count,
        )


def conform_to_target(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Reorder and cast the updates to the target schema. Both must have the same column names."""
    if mismatched := set(target.columns) ^ set(updates.columns):
        raise ValueError(
            f"Target and updates differ in columns: {', '.join(sorted(mismatched))}"
        )
    if updates.dtypes == target.dtypes:
        return updates
    return updates.select(*(F.col(name).cast(dtype) for name, dtype in target.dtypes))


def merge(
    target: DataFrame, updates: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return ``target`` after upserting ``updates``, whose keys must be unique and non-null.

    Every matched row is fully replaced, so duplicate keys in the target remain. New keys are
    inserted, and keys flagged with ``DELETE_FLAG_COLUMN`` are deleted. All other rows are kept,
    including those with a null key.

    If ``order`` is given, a row is only replaced by one that is greater in those columns. The
    result is then the same however the updates are batched or replayed.

    Uses a single full outer join, which does not shuffle a target that is bucketed by the key.
    """
    is_deleted = (
        F.col(DELETE_FLAG_COLUMN)
        if DELETE_FLAG_COLUMN in updates.columns
        else F.lit(False)
    )
    source = updates.withColumn(DELETE_FLAG_COLUMN, is_deleted)
    source = conform_to_target(
        source, target.withColumn(DELETE_FLAG_COLUMN, F.lit(False))
    )
    values = F.struct(*(name for name in target.columns if name not in key))
    old, new = F.col("_old"), F.col("_new")

    def get_sort_key(row: Column) -> Column:
        return F.struct(*(row[name] for name in order))

    replacement = (
        F.when(old.isNull() | (get_sort_key(new) > get_sort_key(old)), new)
        if order
        else new
    )
    return (
        target.select(*key, values.alias("_old"))
        .join(
            source.select(*key, values.alias("_new"), DELETE_FLAG_COLUMN),
            list(key),
            "full",
        )
        .where(f"{DELETE_FLAG_COLUMN} IS NOT TRUE")
        .select(*key, F.coalesce(replacement, old).alias("_row"))
        .select(*key, "_row.*")
        .select(*target.columns)
    )


def exclude_deletes(updates: DataFrame) -> DataFrame:
    """Filter out deletes and drop the delete flag column, if present."""
    return (
        updates.where(~F.col(DELETE_FLAG_COLUMN)).drop(DELETE_FLAG_COLUMN)
        if DELETE_FLAG_COLUMN in updates.columns
        else updates
    )
