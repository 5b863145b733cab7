"""Detect deliveries that deviate from the feed's baseline.

A delivery is one file in one load. Each is aggregated into metrics for volume, event mix, lateness
and rule failures. The baseline is the median and median absolute deviation (MAD) over all
deliveries, both of which are robust to the anomalous deliveries themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.events import EVENT_RULES, normalize
from eventmart.bookings.state import is_cancellation, is_creation
from eventmart.functions.dates import MICROS_PER_HOUR, micros_between
from eventmart.functions.measures import safe_divide
from eventmart.operators.rules import RuleSet
from eventmart.session import materialize

DELIVERY_KEY = ("_source_file", "_ingested_at")
LATE_AFTER_HOURS = 7 * 24

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

# Floor on the spread of scaled metrics. Smaller differences don't matter even in a stable feed.
MIN_SPREAD = 0.02


def delivery_metrics(bronze: DataFrame, rules: RuleSet = EVENT_RULES) -> DataFrame:
    """Return one row per delivery and ``metric``, with its ``observed`` value.

    ``scaled`` is that value after a variance-stabilizing transform. ``noise`` is its approximate
    standard error, which depends only on the sample size.
    """
    lag = micros_between("event_timestamp", "_ingested_at") / MICROS_PER_HOUR
    fare = F.when(
        F.col("is_valid"), safe_divide(F.col("amount"), F.col("passenger_count"))
    )
    row_count = F.count("*")
    is_invalid = ~F.col("is_valid")

    def build_metric(
        name: str, observed: Column, scaled: Column, noise: Column
    ) -> Column:
        fields = observed.cast("double").alias("observed"), scaled.alias("scaled")
        return F.struct(F.lit(name).alias("metric"), *fields, noise.alias("noise"))

    def share_metric(name: str, condition: Column) -> Column:
        observed = F.count_if(condition) / row_count
        return build_metric(
            name, observed, F.asin(F.sqrt(observed)), 0.5 / F.sqrt(row_count)
        )

    def mean_metric(name: str, value: Column) -> Column:
        # Like a geometric mean, but defined for zero and negative values too.
        scaled = F.avg(F.asinh(value))
        return build_metric(
            name, F.sinh(scaled), scaled, F.try_divide(F.lit(1), F.sqrt(F.count(value)))
        )

    metrics = F.array(
        build_metric("row_count", row_count, F.log(row_count), 1 / F.sqrt(row_count)),
        share_metric("invalid_share", is_invalid),
        *(
            share_metric(f"failing_{name}", is_invalid & ~rules.passes(name))
            for name in rules.names
        ),
        share_metric("creation_share", is_creation()),
        share_metric("cancellation_share", is_cancellation()),
        share_metric("late_share", lag > LATE_AFTER_HOURS),
        mean_metric("typical_lag_hours", lag),
        mean_metric("typical_fare", fare),
    )
    validated = normalize(bronze).withColumn("is_valid", rules.all_pass())
    deliveries = validated.groupBy(*DELIVERY_KEY).agg(
        row_count.alias("row_count"), metrics.alias("metrics")
    )
    return deliveries.select(*DELIVERY_KEY, "row_count", F.inline("metrics"))


def anomaly_alerts(
    bronze: DataFrame, threshold: float = 4.0, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Return delivery metrics whose absolute robust z-score is at least ``threshold``.

    ``score`` is the signed z-score. A small delivery is scored against its own standard error
    when that exceeds the feed's spread, so one bad row in a two-row file raises no alert.
    """
    metrics = materialize(delivery_metrics(bronze, rules))

    def with_medians(df: DataFrame, **values: Column) -> DataFrame:
        medians = (
            F.percentile_approx(value, 0.5).alias(name)
            for name, value in values.items()
        )
        metric_medians = df.groupBy("metric").agg(*medians)
        return df.join(F.broadcast(metric_medians), "metric")

    residual = F.col("scaled") - F.col("centre")
    with_baseline = with_medians(
        metrics, usual=F.col("observed"), centre=F.col("scaled")
    )
    spread = F.greatest(MAD_TO_SIGMA * F.col("deviation"), "noise", F.lit(MIN_SPREAD))
    scored = with_medians(with_baseline, deviation=F.abs(residual)).withColumn(
        "score", residual / spread
    )
    return scored.where(F.abs("score") >= threshold).select(
        *DELIVERY_KEY,
        "row_count",
        "metric",
        "observed",
        "usual",
        "score",
        F.when(F.col("score") > 0, "HIGH").otherwise("LOW").alias("direction"),
    )
