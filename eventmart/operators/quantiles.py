"""Exact quantiles per group, without collecting a group's values into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 16


def exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Compute quantiles of an integer column per group. Skips null values but keeps null groups.

    Returns the group columns, ``value_count``, ``value_sum`` and one column per entry of
    ``percentiles``: the smallest value with at least that percentage of the group at or below it.

    Equal values are counted before the shuffle. Cumulative counts are then computed at two levels:
    across bands of ``2 ** band_bits`` consecutive integers and within each band. A window therefore
    holds either one band's distinct values or one group's bands, at most about 65,000 rows for
    32-bit values, regardless of group size.
    """
    band = F.shiftright(F.col(value_column).cast("bigint"), band_bits)
    value_counts = (
        df.where(F.isnotnull(value_column))
        .groupBy(*group_columns, value_column)
        .agg(F.count("*").alias("_rows"))
        .select(
            F.struct(*group_columns).alias("_group"),
            band.alias("_band"),
            value_column,
            "_rows",
        )
    )

    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("_band_rows").over(group_window.orderBy("_band"))
    band_offsets = (
        value_counts.groupBy("_group", "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .select(
            "_group",
            "_band",
            (cumulative_count - F.col("_band_rows")).alias("_below_band"),
            F.sum("_band_rows").over(group_window).alias("_group_rows"),
        )
    )

    rank_in_band = F.sum("_rows").over(
        Window.partitionBy("_group", "_band").orderBy(value_column)
    )
    ranked = value_counts.withColumn("_in_band", rank_in_band).join(
        band_offsets, ["_group", "_band"]
    )
    rank = F.col("_below_band") + F.col("_in_band")
    quantiles = [
        F.min(
            F.when(rank * 100 >= F.col("_group_rows") * percentile, F.col(value_column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    summary = ranked.groupBy("_group").agg(
        F.sum("_rows").alias("value_count"),
        F.sum(F.col("_rows").cast("decimal(19,0)") * F.col(value_column)).alias(
            "value_sum"
        ),
        *quantiles,
    )
    return summary.select("_group.*", "value_count", "value_sum", *percentiles)
