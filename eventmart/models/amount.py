"""Predict the expected amount of a new booking.

The fare per passenger is modelled as a base fare times one factor each for route, channel, lead
time, party size and weekday of departure. Each factor is fitted in turn as the median residual
given the others (Tukey's median polish). This makes the model robust to the zero and hundredfold
amounts that it is meant to detect.
"""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.state import get_first_creations, route
from eventmart.functions.measures import zero_if_null
from eventmart.models.features import fare, log_lead_time, quantize, with_training_flag
from eventmart.session import cached, collect_to_local_relation

# Levels are hashed into this many buckets, which bounds the size of a broadcast factor table.
LEVEL_BUCKETS = 2**20

# Shrinkage prior: each level is treated as having this many extra bookings with zero effect.
PRIOR_BOOKINGS = 0.5

# The route dominates the fare, so it is fitted first and refitted after the other factors.
FITTING_ORDER = ("route", "lead", "channel", "party", "weekday", "route")


@dataclass(frozen=True)
class AmountModel:
    """The log base fare and, for each factor, a lookup table of per-level effects."""

    log_base: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, creations: DataFrame) -> DataFrame:
        """Add ``expected_amount`` to creation events. Levels unseen in training have no effect."""
        fitted = self.with_fitted(creations.withColumns(_factor_levels()))
        expected = F.greatest(F.expm1("fitted"), F.lit(0.0)) * F.col("passenger_count")
        return fitted.select(*creations.columns, expected.alias("expected_amount"))

    def with_fitted(self, levels: DataFrame) -> DataFrame:
        """Add ``fitted``, the predicted log fare, to rows of factor levels."""
        for factor, table in self.effects.items():
            levels = levels.join(F.broadcast(table), factor, "left")
        effects = (zero_if_null(f"{factor}_effect") for factor in self.effects)
        return levels.withColumn("fitted", sum(effects, F.lit(self.log_base)))


def fit(training: DataFrame) -> AmountModel:
    """Fit the model to creation events, with one aggregation per entry of ``FITTING_ORDER``."""
    levels = (level.alias(factor) for factor, level in _factor_levels().items())
    with cached(training.select(*levels, F.log1p(fare()).alias("log_fare"))) as df:
        model = AmountModel(
            df.agg(zero_if_null(_approx_median(F.col("log_fare")))).first()[0]
        )
        shrinkage = F.count("*") / (F.count("*") + PRIOR_BOOKINGS)
        effect = shrinkage * _approx_median(F.col("log_fare") - F.col("fitted"))
        for factor in FITTING_ORDER:
            other_effects = {
                name: table for name, table in model.effects.items() if name != factor
            }
            fitted = AmountModel(model.log_base, other_effects).with_fitted(df)
            table = collect_to_local_relation(
                fitted.groupBy(factor).agg(effect.alias(f"{factor}_effect"))
            )
            model = AmountModel(model.log_base, {**other_effects, factor: table})
    return model


def expected_amounts(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on bookings created before ``train_before`` and predict every booking's amount."""
    bookings = with_training_flag(get_first_creations(events), train_before)
    predictions = fit(bookings.where("is_training")).predict(bookings)
    return predictions.select("booking_id", "is_training", "amount", "expected_amount")


def _factor_levels() -> dict[str, Column]:
    values = {
        "route": route(),
        "lead": quantize(log_lead_time(), 0.4),
        "channel": F.col("booking_channel"),
        "party": quantize(F.log("passenger_count"), 1.0),
        "weekday": F.dayofweek("departure_date"),
    }
    return {
        name: F.pmod(F.hash(value), F.lit(LEVEL_BUCKETS))
        for name, value in values.items()
    }


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1_000)
