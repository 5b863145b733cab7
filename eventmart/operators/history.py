"""Skew-resistant window functions over each key's ordered rows.

A window partitioned by key sends all rows of a key to one task. Here hot keys are first split
into slices of similar size, and windows are evaluated per slice. State needed from other slices
(an adjacent value, a sum, a maximum) is aggregated to one value per slice and joined back through
a small carry-over table. Keys with few rows skip this step.

Slice boundaries come from a sample. They affect how work is distributed, never the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmart.functions.measures import zero_if_null
from eventmart.operators.joins import (
    BROADCAST_BYTES,
    materialize_lookup,
    estimate_row_bytes,
)
from eventmart.session import SHUFFLE_PARTITIONS, materialize

MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 20

# Approximate cap on the slice count, regardless of input size. It bounds the size of the sample,
# the boundaries and every carry-over table.
MAX_SLICES = 100_000

# Larger sort keys are not used as boundaries, which caps the byte size of the boundary broadcast.
MAX_BOUNDARY_BYTES = BROADCAST_BYTES // MAX_SLICES

# Slice id for keys that are not split. The slices of a hot key are numbered from 0.
UNSLICED = -1


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A window function over ``value`` that can be evaluated across the slices of a key."""

    value: Column

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    @abstractmethod
    def over(self, window: WindowSpec, carry_over: Column) -> Column:
        """Evaluate over ``window``, given ``carry_over``, the result for the rows outside it."""


class Previous(WindowFunction):
    """The value from the key's previous row, or null for its first row."""

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def over(self, window: WindowSpec, carry_over: Column) -> Column:
        has_previous = F.lag(F.lit(True)).over(window)
        return F.when(has_previous, F.lag(self.value).over(window)).otherwise(
            carry_over
        )


class Next(WindowFunction):
    """The value from the key's next row, or null for its last row."""

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def over(self, window: WindowSpec, carry_over: Column) -> Column:
        has_next = F.lead(F.lit(True)).over(window)
        return F.when(has_next, F.lead(self.value).over(window)).otherwise(carry_over)


class EarlierTotal(WindowFunction):
    """The sum over the key's preceding rows, or 0 if there are none."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def over(self, window: WindowSpec, carry_over: Column) -> Column:
        return zero_if_null(
            F.sum(self.value).over(_preceding_rows(window))
        ) + zero_if_null(carry_over)


class EarlierMax(WindowFunction):
    """The maximum over the key's preceding rows, or null if there are none."""

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def over(self, window: WindowSpec, carry_over: Column) -> Column:
        return F.greatest(F.max(self.value).over(_preceding_rows(window)), carry_over)


@dataclass(frozen=True)
class History:
    """Rows ordered within each key. Create with :meth:`of` and get the result with :meth:`rows`."""

    sliced: DataFrame
    key: str
    order: Sequence[str]
    has_long_keys: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        rows_per_slice: int | None = None,
    ) -> History:
        """Split ``rows`` into slices. ``key`` must be non-null and ``order`` unique within a key.

        The default slice size is a fraction of an average shuffle partition.
        """
        spark, row_count = rows.sparkSession, rows.count()
        if rows_per_slice is None:
            num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
            rows_per_slice = max(
                MIN_SLICE_ROWS, row_count // (num_partitions * SLICES_PER_PARTITION)
            )
        rows_per_slice = max(rows_per_slice, row_count // MAX_SLICES)
        if row_count > rows_per_slice:
            # Collect the boundaries once and embed them in the plan, so all uses see the same ones.
            boundaries_df = _compute_slice_boundaries(rows, key, order, rows_per_slice)
            if boundaries := boundaries_df.toArrow():
                max_boundaries = pc.max(
                    pc.list_value_length(boundaries["_cuts"])
                ).as_py()
                boundary_lookup = F.broadcast(
                    spark.createDataFrame(boundaries, boundaries_df.schema)
                )
                hashed = rows.withColumn("_key", F.xxhash64(key))
                sliced = _assign_slices(
                    hashed.join(boundary_lookup, "_key", "left").drop("_key"),
                    order,
                    max_boundaries,
                )
                return cls(sliced, key, order, has_long_keys=True)
        return cls(
            rows.withColumn("_slice", F.lit(UNSLICED)), key, order, has_long_keys=False
        )

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, without the internal slice id."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> History:
        """Filter the rows. Subsequent window functions see only the remaining rows.

        Computing the carry-over scans them again, so if there are hot keys the result is
        materialized to avoid recomputing earlier steps.
        """
        filtered = self.sliced.where(condition)
        return replace(
            self, sliced=materialize(filtered) if self.has_long_keys else filtered
        )

    def with_columns(self, **window_funcs: WindowFunction) -> History:
        """Add one column per window function. Functions in one call share a carry-over table."""
        rows, carry_over = self.sliced, dict.fromkeys(window_funcs, F.lit(None))
        if self.has_long_keys:
            rows = rows.join(
                materialize_lookup(self._hand_over(window_funcs)),
                [self.key, "_slice"],
                "left",
            )
            carry_over = {name: F.col("_handed")[name] for name in window_funcs}
        slice_window = Window.partitionBy(self.key, "_slice").orderBy(*self.order)
        new_columns = (
            func.over(slice_window, carry_over[name]).alias(name)
            for name, func in window_funcs.items()
        )
        return replace(self, sliced=rows.select(*self.sliced.columns, *new_columns))

    def _hand_over(self, window_funcs: dict[str, WindowFunction]) -> DataFrame:
        """Compute each slice's carry-over by applying the functions to hot-key slice summaries."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.where(F.col("_slice") != UNSLICED)
            .groupBy("_slice", self.key)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        key_window = Window.partitionBy(self.key).orderBy("_slice")
        carry_over_columns = (
            replace(func, value=F.col(name)).over(key_window, F.lit(None)).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            self.key, "_slice", F.struct(*carry_over_columns).alias("_handed")
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_slice_boundaries(
    rows: DataFrame, key: str, order: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return each hot key's hash (``_key``) and its ascending slice upper bounds (``_cuts``)."""
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    eligible = rows.where(estimate_row_bytes(order) <= MAX_BOUNDARY_BYTES)
    sort_keys = eligible.select(
        F.xxhash64(key).alias("_key"), F.struct(*order).alias("_at")
    )
    sample = sort_keys.sample(stride / rows_per_slice, seed=0)
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_at"))
    return (
        sample.withColumn("_ends_slice", row_number % stride == 0)
        .where("_ends_slice")
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_at")).alias("_cuts"))
    )


def _assign_slices(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the count of boundaries below the row (binary search)."""
    rows = rows.withColumn("_slice", F.when(F.isnull("_cuts"), UNSLICED).otherwise(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = F.col("_slice") + 2**power
        exceeds_boundary = F.get("_cuts", candidate - 1) < F.struct(*order)
        rows = rows.withColumn(
            "_slice", F.when(exceeds_boundary, candidate).otherwise(F.col("_slice"))
        )
    # A slice filter pushed down into the search would triple in expression size at every step.
    # Exploding a single-element array blocks that predicate pushdown.
    return rows.drop("_cuts").withColumn("_slice", F.explode(F.array("_slice")))
