"""Bronze ingestion audits: loaded files, ingestion gaps and late-arriving data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.events import EVENT_RULES, valid_events
from eventmart.functions.dates import utc_date, week_start
from eventmart.functions.measures import safe_divide, total
from eventmart.operators.latest import earliest_per_key
from eventmart.operators.rules import RuleSet

ARRIVAL_LAG_DAYS = (1, 2, 3, 7, 14, 30)


def summarize_loaded_files(
    bronze: DataFrame, run_start_times: Sequence[datetime]
) -> DataFrame:
    """Return the ingestion run number, row count and null event id count for each file.

    ``run_start_times`` holds the start time of each run. Runs are numbered from 1.
    """
    run_number = sum(
        (F.max("_ingested_at") >= start).cast("int") for start in run_start_times
    )
    return bronze.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.lit(run_number).alias("loaded_in_run"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("event_id")).alias("null_event_ids"),
    )


def find_ingestion_gaps(bronze: DataFrame) -> DataFrame:
    """Return date ranges with no ingestion, with row counts for the days before and after each.

    ``catch_up_ratio`` is the next day's row count over the backlog expected at the prior daily rate.
    A value near 1 means the load was only delayed; a much lower one suggests missing files.
    """
    daily_counts = bronze.groupBy("_ingestion_date").agg(
        F.count("*").alias("rows_after")
    )
    # This unpartitioned window holds only one row per day, regardless of event volume.
    date_window = Window.orderBy("_ingestion_date")
    previous_load_date = F.lag("_ingestion_date").over(date_window)
    gaps = daily_counts.select(
        F.date_add(previous_load_date, 1).alias("first_missed_date"),
        (F.datediff("_ingestion_date", previous_load_date) - 1).alias("missed_days"),
        F.lag("rows_after").over(date_window).alias("rows_before"),
        "rows_after",
    ).where("missed_days > 0")
    expected_backlog = F.col("rows_before") * (F.col("missed_days") + 1)
    return gaps.withColumn(
        "catch_up_ratio", safe_divide(F.col("rows_after"), expected_backlog)
    )


def compute_arrival_completeness(
    bronze: DataFrame,
    lag_days: Sequence[int] = ARRIVAL_LAG_DAYS,
    rules: RuleSet = EVENT_RULES,
) -> DataFrame:
    """Compute the share of each week's events ingested within each ``lag_days`` threshold.

    Use this to decide how long to wait before closing a period. Each event is counted once, using
    the event time and ingestion time of its first valid delivery. Events dated after their
    ingestion date indicate clock skew and are counted only in ``future_dated_count``.

    ``is_observed`` is true if bronze's ingestion dates span the full week plus the threshold.
    Otherwise early or late arrivals are unknown, and the share is null.
    """
    load_date = utc_date("_ingested_at")
    load_date_range = bronze.agg(F.min(load_date), F.max(load_date)).first()
    first_load_date, last_load_date = (
        F.lit(day).cast("date") for day in load_date_range
    )
    deliveries = valid_events(bronze, rules)
    first_deliveries = earliest_per_key(
        deliveries, ["event_id"], ["_ingested_at", "event_timestamp"]
    )
    event_date = utc_date("event_timestamp")
    delay_counts = first_deliveries.groupBy(
        week_start(event_date).alias("event_week"),
        F.datediff(load_date, event_date).alias("delay"),
    ).count()

    week = F.col("event_week")
    delay = F.col("delay")
    threshold = F.col("within_days")
    event_count, loaded_count, future_dated_count = (
        total(F.when(condition, F.col("count")))
        for condition in (delay >= 0, delay.between(0, threshold), delay < 0)
    )
    is_observed = (week >= first_load_date) & (
        F.date_add(week, 6 + threshold) <= last_load_date
    )
    per_threshold = delay_counts.withColumn(
        "within_days", F.explode(F.lit(sorted(set(lag_days))))
    )
    return per_threshold.groupBy(week, threshold).agg(
        event_count.alias("event_count"),
        future_dated_count.alias("future_dated_count"),
        loaded_count.alias("loaded_count"),
        is_observed.alias("is_observed"),
        F.when(is_observed, safe_divide(loaded_count, event_count)).alias(
            "loaded_share"
        ),
    )
