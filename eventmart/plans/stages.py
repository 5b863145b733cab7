"""The four stages of a refresh. They hand data to each other through tables alone."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventmart.bookings.events import EVENT_RULES, clean_events, quarantine_rows
from eventmart.bookings.schema import EVENT_SCHEMA, LINEAGE_SCHEMA, get_added_fields
from eventmart.bookings.star import (
    build_dim_date,
    fact_rows,
    build_dim_flight,
    build_star_checks,
)
from eventmart.bookings.state import get_current_state
from eventmart.operators.checks import enforce
from eventmart.operators.rules import RuleSet
from eventmart.plans import touched
from eventmart.session import cached, run_concurrently
from eventmart.sources.landing import stream_landing, with_load_time
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.runner import StreamRunner, await_queries

log = logging.getLogger(__name__)


def get_event_schema(warehouse: Warehouse, bronze: str) -> StructType:
    """The fields that are read from landing files: the standard ones, and any added to bronze."""
    stored = warehouse.read(bronze).schema if warehouse.exists(bronze) else EVENT_SCHEMA
    return StructType(
        [*EVENT_SCHEMA, *(stored[name] for name in get_added_fields(stored.names))]
    )


def start_ingestion(
    warehouse: Warehouse,
    landing: str,
    bronze: str,
    runner: StreamRunner,
    loaded_at: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start appending the unseen files of the ``landing`` folder to the table ``bronze``.

    Records are stored as received, partitioned by ingestion date. Without ``loaded_at`` each
    batch is stamped with its own time, which suits a runner that keeps going.
    """
    event = get_event_schema(warehouse, bronze)
    records = stream_landing(warehouse.spark, landing, files_per_batch, event)
    return runner.append(
        with_load_time(records, loaded_at), warehouse, bronze, ["_ingestion_date"]
    )


def ingest_bronze(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    bronze: str,
    files_per_batch: int | None = None,
) -> dict[str, int]:
    """Load each landing file that the checkpoint has not seen, stop, and count the table's rows.

    The records of one run share one ``_ingested_at``, so the way in which the backlog happens to
    be batched cannot decide which delivery of an event wins.
    """
    runner = StreamRunner(checkpoint)
    await_queries(
        start_ingestion(
            warehouse, landing, bronze, runner, datetime.now(UTC), files_per_batch
        )
    )
    return report_row_counts(warehouse, bronze)


def build_silver(
    warehouse: Warehouse,
    bronze: str,
    silver: str,
    quarantine: str,
    rules: RuleSet = EVENT_RULES,
) -> dict[str, int]:
    """Upsert the clean events of all of ``bronze`` into ``silver``, the rest into ``quarantine``.

    Returns the row counts of the two written tables.
    """
    records = warehouse.read(bronze)
    with warehouse.sized_for(records, silver):
        run_concurrently(
            warehouse.spark,
            lambda: upsert_events(warehouse, clean_events(records, rules), silver),
            lambda: upsert_quarantine(warehouse, records, quarantine, rules),
        )
    return report_row_counts(warehouse, silver, quarantine)


def upsert_events(
    warehouse: Warehouse,
    events: DataFrame,
    silver: str,
    order: Sequence[str] = (),
    track: bool = False,
) -> None:
    """Upsert clean events, one per ``event_id``. Without an ``order`` even an older one wins.

    With ``track``, and ever after, the bookings that gain or lose an event are noted first.
    """
    key = ["event_id"]
    if not track and not touched.is_change_tracking_enabled(warehouse, silver):
        warehouse.upsert(silver, events, key, deduplicated=True, order=order)
        return
    with warehouse.sized_for(events, silver), cached(events, resizable=False):
        stored = warehouse.read_or_empty(silver, events.schema, key)
        replaced = stored.join(
            warehouse.by_key(events.select(key), key), key, "left_semi"
        )
        touched.mark_pending(warehouse, silver, replaced.unionByName(events))
        warehouse.upsert(silver, events, key, deduplicated=True, order=order)


def upsert_quarantine(
    warehouse: Warehouse,
    records: DataFrame,
    quarantine: str,
    rules: RuleSet = EVENT_RULES,
) -> None:
    """Upsert the invalid ones among received records, so that a rerun repeats none of them."""
    rejected = quarantine_rows(records, rules)
    warehouse.upsert(quarantine, rejected, ["quarantine_id"], deduplicated=True)


def build_gold(
    warehouse: Warehouse, silver: str, dates: str, flights: str, facts: str
) -> dict[str, int]:
    """Upsert the current state of every booking in ``silver`` into the three tables of the star.

    Returns their row counts.
    """
    with warehouse.sized_for(silver, facts):
        upsert_star(
            warehouse, get_current_state(warehouse.read(silver)), dates, flights, facts
        )
    if touched.has_pending(warehouse, silver):
        touched.mark_resolved(warehouse, silver)
    return report_row_counts(warehouse, dates, flights, facts)


def upsert_star(
    warehouse: Warehouse, bookings: DataFrame, dates: str, flights: str, facts: str
) -> None:
    """Upsert current bookings into the star.

    The dimensions go first, so that a failure in between leaves no fact row without its members.
    """
    needed = bookings.drop("event_type", *LINEAGE_SCHEMA.names)
    with warehouse.sized_for(needed, facts), cached(needed, resizable=False):
        upsert_dimensions(warehouse, needed, dates, flights)
        rows = fact_rows(needed, get_added_fields(needed.columns))
        warehouse.upsert(facts, rows, ["booking_id"], deduplicated=True)


def upsert_dimensions(
    warehouse: Warehouse, bookings: DataFrame, dates: str, flights: str
) -> None:
    """Upsert the dates and the flights of current bookings, side by side."""
    run_concurrently(
        warehouse.spark,
        lambda: upsert_dates(warehouse, bookings, dates),
        lambda: upsert_flights(warehouse, bookings, flights),
    )


def upsert_dates(warehouse: Warehouse, bookings: DataFrame, dates: str) -> None:
    """Upsert the departure dates of current bookings into the date dimension."""
    warehouse.upsert(dates, build_dim_date(bookings), ["date_key"], deduplicated=True)


def upsert_flights(warehouse: Warehouse, bookings: DataFrame, flights: str) -> None:
    """Upsert the flights of current bookings into the flight dimension."""
    warehouse.upsert(
        flights, build_dim_flight(bookings), ["flight_key"], deduplicated=True
    )


def validate_gold(
    warehouse: Warehouse, dates: str, flights: str, facts: str
) -> DataFrame:
    """Check the stored star and raise ``DataQualityError`` for the first check that fails.

    Returns the report of all checks, which the error carries as well. No table is changed.
    """
    names = (dates, flights, facts)
    checks = build_star_checks(*names)
    report = enforce({name: warehouse.read(name) for name in names}, checks)
    log.info("The star passed all %d checks", len(checks))
    return report


def report_row_counts(warehouse: Warehouse, *tables: str) -> dict[str, int]:
    """Log and return the number of rows in each table."""
    counts = warehouse.row_counts(*tables)
    for table, rows in counts.items():
        log.info("%s holds %d rows", table, rows)
    return counts
