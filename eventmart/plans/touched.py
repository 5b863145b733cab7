"""Track bookings whose silver events have changed since the star schema was last written.

A correction can reassign an event to another booking, and silver does not retain the previous
booking ID. Once a warehouse is refreshed incrementally, every job that writes to silver therefore
first records both the old and new booking IDs in a change tracking table. They remain pending
until the star schema is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.sources.warehouse import Warehouse


def change_table_name(silver: str) -> str:
    return f"{silver}_touched"


def is_change_tracking_enabled(warehouse: Warehouse, silver: str) -> bool:
    """Return whether writes to this silver table must record the affected bookings."""
    return warehouse.exists(change_table_name(silver))


def mark_pending(warehouse: Warehouse, silver: str, events: DataFrame) -> None:
    """Mark the bookings in ``events`` for recomputation, keeping any that are already pending."""
    new_pending = events.select("booking_id", F.lit(True).alias("is_pending"))
    existing_pending = warehouse.read_or_empty(
        change_table_name(silver), new_pending.schema
    ).where("is_pending")
    warehouse.replace(
        change_table_name(silver), new_pending.union(existing_pending).distinct()
    )


def mark_pending_if_tracked(
    warehouse: Warehouse, silver: str, events: DataFrame
) -> None:
    if is_change_tracking_enabled(warehouse, silver):
        mark_pending(warehouse, silver, events)


def has_pending(warehouse: Warehouse, silver: str) -> bool:
    """Return whether any tracked change has yet to be applied to the star schema."""
    if not is_change_tracking_enabled(warehouse, silver):
        return False
    return not warehouse.read(change_table_name(silver)).where("is_pending").isEmpty()


def read_changed_bookings(warehouse: Warehouse, silver: str) -> DataFrame:
    """Return the pending booking IDs, or the most recently resolved IDs if none are pending."""
    return warehouse.read(change_table_name(silver)).select("booking_id")


def mark_resolved(warehouse: Warehouse, silver: str) -> None:
    resolved = read_changed_bookings(warehouse, silver).withColumn(
        "is_pending", F.lit(False)
    )
    warehouse.replace(change_table_name(silver), resolved)
