"""Process batches incrementally, recomputing only the bookings that each batch affects."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.bookings.events import EVENT_RULES, clean_events
from eventmart.bookings.state import get_current_state_for_bookings
from eventmart.operators.rules import RuleSet
from eventmart.plans.stages import upsert_events, upsert_quarantine, upsert_star
from eventmart.plans.tables import TABLES, TableNames
from eventmart.plans.touched import mark_resolved, read_changed_bookings
from eventmart.session import run_concurrently
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.runner import StreamRunner


def start_incremental_refresh(
    warehouse: Warehouse,
    runner: StreamRunner,
    tables: TableNames = TABLES,
    rules: RuleSet = EVENT_RULES,
) -> StreamingQuery:
    """Stream newly appended bronze rows and call :func:`apply_delivery` on each micro-batch.

    Later batches override earlier ones, so rows with the same load time must arrive in one batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_delivery(warehouse, batch_df, tables, rules)

    return runner.for_each_batch(warehouse.read_stream(tables.bronze), process_batch)


def apply_delivery(
    warehouse: Warehouse,
    batch_df: DataFrame,
    tables: TableNames = TABLES,
    rules: RuleSet = EVENT_RULES,
) -> DataFrame:
    """Upsert new bronze rows into silver and quarantine, then refresh the star schema.

    A correction can backdate an event or move it to another booking, so new events cannot simply
    be compared with the fact table. Every booking that gains or loses an event is recomputed from
    its full history, which gives the same result as a full refresh.

    Returns the ``booking_id`` of each affected booking.
    """
    cleaned_events = clean_events(batch_df, rules)
    with warehouse.sized_for(batch_df, tables.silver):
        run_concurrently(
            warehouse.spark,
            lambda: upsert_events(warehouse, cleaned_events, tables.silver, track=True),
            lambda: upsert_quarantine(warehouse, batch_df, tables.quarantine, rules),
        )
    return refresh_pending_bookings(warehouse, tables)


def refresh_pending_bookings(
    warehouse: Warehouse, tables: TableNames = TABLES
) -> DataFrame:
    """Upsert the current state of pending bookings into the star schema and return their ids."""
    changed_bookings = read_changed_bookings(warehouse, tables.silver)
    upsert_star(
        warehouse,
        get_current_state_for_bookings(changed_bookings, warehouse.read(tables.silver)),
        *tables.star
    )
    mark_resolved(warehouse, tables.silver)
    return read_changed_bookings(warehouse, tables.silver)
