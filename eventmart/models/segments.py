"""Cluster bookings into segments with similar lead time, party size and fare."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.state import lead_days, get_first_creations
from eventmart.models.features import fare, quantize
from eventmart.session import materialize, run_concurrently

# The width of a training grid cell, in standard deviations.
GRID_STEP = 0.05

# K-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3


def booking_segments(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each created booking a ``segment``, numbered from 1 by ascending lead time.

    Bookings are clustered by k-means on the standardized logs of lead time, party size and fare.
    """
    lead = F.greatest(lead_days(), F.lit(0)).alias("lead_days")
    bookings = materialize(
        get_first_creations(events).select(
            "booking_id", lead, "passenger_count", fare().alias("fare")
        )
    )
    features = _standardize(
        bookings, F.log1p("lead_days"), F.log("passenger_count"), F.log1p("fare")
    )
    centroids = _fit_centroids(bookings, features, num_segments)
    distances = F.array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    nearest = (
        F.array_position(distances, F.array_min(distances))
        if centroids
        else F.lit(None)
    )
    return bookings.withColumn("segment", nearest.cast("int"))


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))


def _standardize(df: DataFrame, *features: Column) -> list[Column]:
    """Scale the features to mean 0 and variance 1 over ``df``. A constant feature becomes 0."""
    moments = df.agg(*(F.array(F.avg(x), F.stddev_pop(x)) for x in features)).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    """Return sorted centroids, or the occupied grid cells if there are at most ``num_segments``."""
    cell = F.array(*(quantize(x, GRID_STEP) for x in features)).alias("cell")
    cells = materialize(df.groupBy(cell).count().sortWithinPartitions("cell"))
    if len(first_cells := cells.take(num_segments + 1)) <= num_segments:
        return sorted(row.cell for row in first_cells)
    weighted_samples = cells.withColumn("features", array_to_vector(F.col("cell")))
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=60, tol=1e-3)
    fit_tasks = (
        partial(kmeans.fit, weighted_samples, {kmeans.seed: seed})
        for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        run_concurrently(df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
