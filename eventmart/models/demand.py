"""Forecast daily bookings per route.

Most routes see a handful of bookings a day, too few to estimate weekly seasonality or level shifts.
Both are therefore learned from the whole network, and a route contributes only its share of it:

    forecast = the route's share x the network's bookings on that weekday

Both terms are exponentially weighted averages over the weeks before the forecast.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings.state import get_first_creations, route
from eventmart.functions.dates import utc_date
from eventmart.functions.measures import zero_if_null, total
from eventmart.session import materialize

# Half-lives in weeks. Route shares are noisy but stable; network volume is well measured but drifts.
SHARE_HALF_LIFE = 8
PACE_HALF_LIFE = 3

# The observation period starts once cumulative decayed bookings exceed this share of the total.
# This keeps an outlier event dated 1970 from adding decades of zero-booking days.
MIN_SHARE = 1e-6


def daily_demand(events: DataFrame) -> DataFrame:
    """Count ``bookings`` created per ``route`` and UTC ``day``. Days without any are omitted."""
    keys = route().alias("route"), utc_date("event_timestamp").alias("day")
    return (
        get_first_creations(events).groupBy(*keys).agg(F.count("*").alias("bookings"))
    )


def demand_forecast(events: DataFrame, first_day: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` for each route with a booking created before it.

    Only earlier bookings are used for training. Those in the forecast period are joined as actuals.
    """
    demand = materialize(daily_demand(events))
    weeks_ago = F.floor((F.datediff(F.lit(first_day), "day") - 1) / 7)
    history = demand.withColumn("weeks_ago", weeks_ago).where("weeks_ago >= 0")

    weekday_filters = [F.weekday("day") == weekday for weekday in range(7)]
    # These unpartitioned windows hold one row per calendar day, regardless of event volume.
    daily_totals = history.groupBy("day", "weeks_ago").agg(
        F.sum("bookings").alias("bookings")
    )
    running_total, grand_total = (
        F.sum(_decayed_bookings(SHARE_HALF_LIFE)).over(window)
        for window in (Window.orderBy("day"), Window.partitionBy())
    )
    network = (
        daily_totals.withColumn("is_observed", running_total > MIN_SHARE * grand_total)
        .agg(
            total(_decayed_bookings(SHARE_HALF_LIFE)).alias("weight"),
            F.array(
                *(
                    total(F.when(cond, _decayed_bookings(PACE_HALF_LIFE)))
                    for cond in weekday_filters
                )
            ).alias("pace"),
            F.min(F.when(F.col("is_observed"), F.col("day"))).alias("since"),
        )
        .first()
    )

    def bookings_per_weight(day: date) -> float:
        exposure = _exposure(day.weekday(), network.since or first_day, first_day)
        return (
            network.pace[day.weekday()] / exposure / network.weight if exposure else 0.0
        )

    horizon = (
        F.struct(F.lit(day).alias("day"), F.lit(bookings_per_weight(day)).alias("rate"))
        for day in (first_day + timedelta(offset) for offset in range(days))
    )
    routes = history.groupBy("route").agg(
        total(_decayed_bookings(SHARE_HALF_LIFE)).alias("weight")
    )
    forecasts = routes.select("*", F.inline(F.array(*horizon)))
    return forecasts.join(demand, ["route", "day"], "left").select(
        "route",
        F.col("day").alias("forecast_date"),
        zero_if_null("bookings").alias("actual_bookings"),
        (F.col("weight") * F.col("rate")).alias("forecast_bookings"),
    )


def _decayed_bookings(half_life: int) -> Column:
    """Return a day's booking count, exponentially decayed by its age in weeks."""
    return F.col("bookings") * F.pow(0.5, F.col("weeks_ago") / half_life)


def _exposure(weekday: int, since: date, first_day: date) -> float:
    """Sum the decay weights of the observed days on a weekday, including zero-booking days."""
    return sum(
        0.5 ** ((days_ago - 1) // 7 / PACE_HALF_LIFE)
        for days_ago in range(1, (first_day - since).days + 1)
        if (first_day - timedelta(days_ago)).weekday() == weekday
    )
