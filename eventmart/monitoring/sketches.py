"""Single-pass estimates on bronze. Tasks shuffle only fixed-size sketches, avoiding key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.functions.dates import MICROS_PER_SECOND, micros_between
from eventmart.sources.warehouse import Warehouse

# Distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
REGISTER_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# A frequent-items sketch's count error is at most 3.5 * total rows / number of tracked items.
CANDIDATES_PER_HOT_KEY = 40


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count per column."""

    def profile(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.trim(name) == "" if is_string else F.lit(False)).alias(
                "blank_count"
            ),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_estimate"
            ),
        )

    return df.agg(F.array(*map(profile, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def daily_summaries(bronze: DataFrame) -> DataFrame:
    """Return the row count and sketches of non-blank booking and event ids per ingestion date."""

    def sketch_ids(name: str) -> Column:
        return distinct_sketch(F.nullif(F.trim(name), F.lit("")))

    return bronze.groupBy("_ingestion_date").agg(
        F.count("*").alias("row_count"),
        sketch_ids("booking_id").alias("bookings"),
        sketch_ids("event_id").alias("events"),
    )


def update_daily_summaries(
    warehouse: Warehouse, complete_days: DataFrame, table: str
) -> None:
    """Upsert :func:`daily_summaries` for complete days of bronze rows. Other days are unchanged."""
    warehouse.upsert(
        table, daily_summaries(complete_days), ["_ingestion_date"], deduplicated=True
    )


def distinct_per_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct bookings and events per day, month and overall."""
    day = F.col("_ingestion_date")
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    exploded = summaries.select("*", F.inline(F.array(*periods)))
    return exploded.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bookings")).alias("booking_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("events")).alias("event_estimate"),
    )


def ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Per ingestion date, the seconds from business time to loading, with estimated quantiles."""
    lag = micros_between("event_timestamp", "_ingested_at") / MICROS_PER_SECOND
    quantiles = F.percentile_approx(lag, list(LAG_QUANTILES.values()), RANK_ACCURACY)
    timestamped = bronze.where(F.isnotnull("event_timestamp"))
    return timestamped.groupBy("_ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(lag < 0).alias("negative_count"),
        F.max(lag).alias("max_seconds"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each string column, with their estimated counts.

    Every value in at least ``share`` of all rows is returned, and none below half that share.
    Null and empty values are excluded.
    """
    top_k = math.ceil(2 / share)
    sketch_args = F.lit(top_k), F.lit(top_k * CANDIDATES_PER_HOT_KEY)
    top_values = df.agg(
        F.count("*").alias("all_rows"),
        *(
            F.call_function("approx_top_k", F.col(name), *sketch_args).alias(name)
            for name in columns
        ),
    )
    candidates = top_values.unpivot(
        "all_rows", list(columns), "column_name", "leaders"
    ).select(
        "all_rows",
        "column_name",
        F.inline("leaders").alias("key_value", "row_estimate"),
    )
    is_hot = F.col("row_estimate") >= F.col("all_rows") * (0.75 * share)
    return candidates.where(is_hot & (F.col("key_value") != "")).drop("all_rows")
