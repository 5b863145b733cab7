"""Predict the probability that a booking is cancelled soon after creation."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.state import get_creations_with_cancellation
from eventmart.functions.dates import MICROS_PER_HOUR
from eventmart.models.features import fare, log_lead_time, quantize, with_training_flag
from eventmart.session import materialize

CHANNEL_BUCKETS = 1_024
HASHED_FEATURES = 4_096


def label_cancellations(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Return creation events, with ``is_cancelled`` true if cancelled within ``within_days``."""
    in_window = F.col("cancelled_after") <= within_days * 24 * MICROS_PER_HOUR
    return get_creations_with_cancellation(events).withColumn(
        "is_cancelled", in_window.eqNullSafe(True)
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``is_cancelled`` on channel, lead time, party size and fare."""
    features = _features()
    label = F.col("is_cancelled").cast("double").alias("label")
    weighted_samples = training.withColumns(features).groupBy(*features, label).count()
    # A pseudocount of 0.5 per class keeps the model defined when one or both classes are missing.
    prior = training.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in features), "id", F.lit(0.5)
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=["channel", "lead_level"],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.003, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(weighted_samples.union(prior))
    )


def score(model: PipelineModel, creations: DataFrame) -> DataFrame:
    """Add ``cancel_probability`` to creation events, even if their channel is null or unseen."""
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    return model.transform(creations.withColumns(_features())).select(
        *creations.columns, probability
    )


def cancellation_risk(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on bookings created before ``train_before`` and score every booking."""
    bookings = with_training_flag(label_cancellations(events), train_before)
    scored = score(fit(bookings.where("is_training")), bookings)
    return scored.select(
        "booking_id", "is_training", "is_cancelled", "cancel_probability"
    )


def _features() -> dict[str, Column]:
    """Build the features. Lead time is also categorical, to isolate far-future placeholder dates."""
    return {
        "channel": F.pmod(F.hash("booking_channel"), F.lit(CHANNEL_BUCKETS)),
        "log_lead": quantize(log_lead_time(), 0.25),
        "lead_level": quantize(log_lead_time(), 1.0),
        "log_party": quantize(F.log("passenger_count"), 0.5),
        "log_fare": quantize(F.log1p(fare()), 1.0),
    }
