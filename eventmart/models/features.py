"""Model features available at booking creation time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import LINEAGE_SCHEMA
from eventmart.bookings.state import lead_days
from eventmart.functions.measures import safe_divide
from eventmart.session import materialize


def with_training_flag(creations: DataFrame, train_before: datetime) -> DataFrame:
    """Flag rows before the cutoff as ``is_training`` and materialize all for fitting and scoring."""
    pruned = creations.drop("event_id", "event_type", "currency", *LINEAGE_SCHEMA.names)
    return materialize(
        pruned.withColumn("is_training", F.col("event_timestamp") < train_before)
    )


def fare() -> Column:
    """Return the amount per passenger."""
    return safe_divide(F.col("amount"), F.col("passenger_count"))


def log_lead_time() -> Column:
    """Return the signed log1p of the lead time, negative for a departure in the past."""
    return F.signum(lead_days()) * F.log1p(F.abs(lead_days()))


def quantize(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``.

    Rows on the same grid point can be aggregated into one weighted sample. The estimator then
    iterates over a bounded table, and the bookings themselves are scanned only once.
    """
    return F.rint(value / step) * step
