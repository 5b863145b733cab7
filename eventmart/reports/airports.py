"""Airport traffic and route network reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.schema import AIRPORT_COLUMNS
from eventmart.bookings.star import Star, is_active
from eventmart.bookings.state import get_active_bookings
from eventmart.functions.measures import total
from eventmart.operators.network import shortest_path_lengths, page_rank
from eventmart.reports.facts import MONTH_COLUMNS, facts_with_dimensions
from eventmart.session import materialize


def airport_traffic(star: Star) -> DataFrame:
    """Count departing and arriving passengers and destinations served, per airport and month."""
    return _aggregate_airport_traffic(
        _aggregate_passenger_flows(
            facts_with_dimensions(star).where(is_active()), *MONTH_COLUMNS
        ),
        *MONTH_COLUMNS
    )


def airport_reachability(events: DataFrame) -> DataFrame:
    """Return the minimum number of legs between airports connected by actively booked routes."""
    legs = get_active_bookings(events).select(*AIRPORT_COLUMNS)
    return shortest_path_lengths(legs).toDF("origin", "destination", "min_legs")


def airport_hub_rank(events: DataFrame) -> DataFrame:
    """Return each airport's passenger totals and PageRank ``score``, based on active bookings."""
    flows = materialize(_aggregate_passenger_flows(get_active_bookings(events)))
    scores = page_rank(flows).toDF("airport", "score")
    return (
        _aggregate_airport_traffic(flows)
        .drop("destination_count")
        .join(scores, "airport")
    )


def _aggregate_passenger_flows(bookings: DataFrame, *period_columns: str) -> DataFrame:
    return bookings.groupBy(*period_columns, *AIRPORT_COLUMNS).agg(
        F.sum("passenger_count").alias("passengers")
    )


def _aggregate_airport_traffic(flows: DataFrame, *period_columns: str) -> DataFrame:
    """Count each flow at its origin and destination. If one is null, the other still counts."""
    endpoints = flows.select(
        "*", F.posexplode(F.array(*AIRPORT_COLUMNS)).alias("end", "airport")
    )
    is_departure = F.col("end") == 0
    passengers = F.col("passengers")
    non_null_endpoints = endpoints.where(F.isnotnull("airport"))
    return non_null_endpoints.groupBy("airport", *period_columns).agg(
        total(F.when(is_departure, passengers)).alias("departing_passengers"),
        total(F.when(~is_departure, passengers)).alias("arriving_passengers"),
        F.count_if(is_departure & F.isnotnull("arrival_airport")).alias(
            "destination_count"
        ),
    )
