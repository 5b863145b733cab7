"""Revenue reports: breakdowns, daily movements, restatements and fare outliers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.bookings import state
from eventmart.bookings.events import valid_events
from eventmart.bookings.schema import AIRPORT_COLUMNS
from eventmart.bookings.star import Star, is_active
from eventmart.functions.dates import utc_date
from eventmart.functions.measures import (
    AMOUNT_TYPE,
    REVENUE_TYPE,
    sum_amounts,
    zero_if_null,
    safe_divide,
    total,
)
from eventmart.operators.history import Previous
from eventmart.operators.joins import join_summaries, skew_join
from eventmart.operators.quantiles import exact_quantiles
from eventmart.reports.facts import MONTH_COLUMNS, booking_totals, facts_with_dates
from eventmart.reports.routes import with_route_and_month
from eventmart.session import materialize

CALENDAR_LEVELS = ("year", "quarter", "month", "day_of_week")

# Grain labels, indexed by the number of calendar levels rolled up.
GRAINS = ("weekday", "month", "quarter", "year", "all")


def channel_mix(star: Star) -> DataFrame:
    """Return each sales channel's active booking totals and revenue share per departure month."""
    facts = (
        facts_with_dates(star)
        .where(is_active())
        .withColumn("period", F.struct(*MONTH_COLUMNS))
    )
    channel_totals = materialize(
        facts.groupBy("period", "booking_channel").agg(*booking_totals())
    )
    # Channels are free text, so a month may have too many for a single window partition.
    monthly_totals = channel_totals.groupBy("period").agg(
        F.sum("revenue").alias("month_revenue")
    )
    share = safe_divide(F.col("revenue"), F.col("month_revenue")).alias("revenue_share")
    joined = skew_join(channel_totals, monthly_totals, ["period"])
    return joined.select("period.*", *channel_totals.columns[1:], share)


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up active booking totals by weekday within month, month, quarter, year and overall."""
    base_totals = (
        facts_with_dates(star)
        .where(is_active())
        .groupBy(*CALENDAR_LEVELS)
        .agg(*booking_totals())
    )
    grain = F.get(F.lit(list(GRAINS)), F.bit_count(F.grouping_id())).alias("grain")
    aggregates = [
        total("booking_count").alias("booking_count"),
        total("passenger_count").alias("passenger_count"),
        sum_amounts("revenue").alias("revenue"),
    ]
    subtotals = (
        base_totals.rollup(*CALENDAR_LEVELS)
        .agg(grain, *aggregates)
        .where("grain != 'all'")
    )
    # On empty input a rollup returns no rows, whereas a global aggregate still returns a total.
    grand_total = base_totals.agg(F.lit("all").alias("grain"), *aggregates)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return totals.select("grain", *base_totals.columns)


def daily_revenue_movement(events: DataFrame) -> DataFrame:
    """Return the daily change in booked revenue and each day's closing balance.

    An event's movement is its amount minus that of the booking's previous event, with
    cancellations valued at 0. A booking's first event is classified as new, later cancellations as
    cancelled, and all other events as changed.
    """
    value = F.when(state.is_cancellation(), 0).otherwise(F.col("amount"))
    transitions = (
        state.build_event_history(events)
        .with_columns(value_before=Previous(value))
        .rows()
    )
    movement = value - zero_if_null("value_before")
    is_first = F.isnull("value_before")

    def sum_movement_if(condition: Column) -> Column:
        return sum_amounts(F.when(condition, movement))

    daily_totals = transitions.groupBy(
        utc_date("event_timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("event_count"),
        sum_movement_if(is_first).alias("new_revenue"),
        sum_movement_if(~is_first & ~state.is_cancellation()).alias("changed_revenue"),
        sum_movement_if(~is_first & state.is_cancellation()).alias("cancelled_revenue"),
        sum_amounts(movement).alias("net_revenue"),
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of event volume.
    balance = F.sum("net_revenue").over(Window.orderBy("event_date"))
    return daily_totals.withColumn("closing_revenue", balance.cast(REVENUE_TYPE))


def revenue_restatement(
    bronze: DataFrame, period_end: datetime, reported_at: datetime
) -> DataFrame:
    """Compare route revenue at ``period_end`` as known at ``reported_at`` and as known now.

    Differences come from events and corrections ingested after the report was produced.
    """
    states = state.compare_booking_states(
        valid_events(bronze),
        seen=F.col("_ingested_at") < reported_at,
        fields=("event_type", *AIRPORT_COLUMNS, "departure_date", "amount"),
        counted=F.col("event_timestamp") < period_end,
    )
    views = ("reported", "restated")
    bookings = states.select(
        F.posexplode(F.array("of_seen", "of_all")).alias("view", "state")
    )
    active_bookings = bookings.select("view", "state.*").where(~state.is_cancellation())
    view_filters = {
        name: F.col("view") == position for position, name in enumerate(views)
    }
    counts = [
        F.count_if(condition).alias(f"{name}_bookings")
        for name, condition in view_filters.items()
    ]
    revenues = [
        sum_amounts(F.when(condition, F.col("amount"))).alias(f"{name}_revenue")
        for name, condition in view_filters.items()
    ]
    totals = (
        with_route_and_month(active_bookings)
        .groupBy(*MONTH_COLUMNS, "route")
        .agg(*counts, *revenues)
    )
    change = F.col("restated_revenue") - F.col("reported_revenue")
    return totals.withColumn("revenue_change", change.cast(REVENUE_TYPE))


def amount_outliers(events: DataFrame, factor: int = 5) -> DataFrame:
    """Return active bookings whose fare per passenger is an outlier for their route.

    Outliers are above ``median * factor`` or below ``median / factor``. This catches errors that
    pass all row-level rules, such as cents sent as euros.
    """
    fare_cents = F.call_function("div", F.col("amount") * 100, F.col("passenger_count"))
    bookings_with_fares = state.get_active_bookings(events).withColumns(
        {"route": state.route(), "cents": fare_cents}
    )
    fares = materialize(
        bookings_with_fares.select("booking_id", "route", "amount", "cents")
    )
    medians = exact_quantiles(fares, ["route"], "cents", {"median_cents": 50})
    fare = F.col("cents")
    median = F.col("median_cents")
    direction = F.when(fare > factor * median, "HIGH").when(
        factor * fare < median, "LOW"
    )
    outliers = join_summaries(fares, medians, "route", "value_count").where(
        direction.isNotNull()
    )
    return outliers.select(
        "booking_id",
        "route",
        "amount",
        _cents_to_euros(fare).alias("fare"),
        _cents_to_euros(median).alias("median_fare"),
        direction.alias("direction"),
    )


def _cents_to_euros(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE)
