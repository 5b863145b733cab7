"""Deduplicate to one row per key.

Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each map
task therefore emits at most one row per key, and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns. Nulls sort lowest."""
    return _first_per_key(df, key, [F.desc(name) for name in order])


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by the ``order`` columns. Nulls sort lowest."""
    return _first_per_key(df, key, [F.asc(name) for name in order])


def _first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
