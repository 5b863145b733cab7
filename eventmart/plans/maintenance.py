"""Maintenance jobs: replay quarantined events, build history, and repair or rebuild tables."""

from pyspark.sql import DataFrame

from eventmart.bookings import events
from eventmart.bookings.events import EVENT_RULES
from eventmart.bookings.mending import repair_star_schema
from eventmart.bookings.schema import STORED_EVENT_SCHEMA
from eventmart.bookings.star import Star, build_star_schema
from eventmart.bookings.state import get_current_state, build_booking_versions
from eventmart.operators.joins import anti_join
from eventmart.operators.rules import RuleSet
from eventmart.plans.stages import report_row_counts, upsert_events, upsert_quarantine
from eventmart.plans.tables import TABLES, TableNames
from eventmart.plans.touched import mark_pending_if_tracked
from eventmart.session import cached, materialize, run_concurrently
from eventmart.sources.warehouse import Warehouse


def recoverable_events(
    rejected: DataFrame, known_ids: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Repair rejected events and return the valid ones that are not in ``known_ids``."""
    repaired = rules.valid(
        events.repair_records(rejected.select(*STORED_EVENT_SCHEMA.names))
    )
    return events.get_latest_deliveries(anti_join(repaired, known_ids, ["event_id"]))


def replay_quarantine(
    warehouse: Warehouse,
    rejected: DataFrame,
    pending_events: DataFrame | None = None,
    tables: TableNames = TABLES,
    rules: RuleSet = EVENT_RULES,
) -> DataFrame:
    """Upsert the :func:`recoverable_events` in ``rejected`` into silver and return them.

    Records that were valid on arrival take precedence. A repaired row is skipped if its event is
    already in silver or in ``pending_events`` (valid events not yet written to silver).

    The next full or incremental refresh propagates the recovered events to the star schema.
    """
    known_ids = warehouse.read_or_empty(tables.silver, STORED_EVENT_SCHEMA).select(
        "event_id"
    )
    if pending_events is not None:
        known_ids = known_ids.union(pending_events.select("event_id"))
    recovered = materialize(recoverable_events(rejected, known_ids, rules))
    upsert_events(warehouse, recovered, tables.silver)
    return recovered


def build_history(warehouse: Warehouse, silver: str, history: str) -> dict[str, int]:
    """Write all booking versions to the ``history`` table and return its row count.

    The table is overwritten rather than upserted because a late-arriving event can renumber or
    remove later versions.
    """
    warehouse.replace(history, build_booking_versions(warehouse.read(silver)))
    return report_row_counts(warehouse, history)


def repair_gold(
    warehouse: Warehouse, tables: TableNames = TABLES, rules: RuleSet = EVENT_RULES
) -> dict[str, int]:
    """Repair the stored star schema and return row counts for its tables and the rejected facts.

    Silver events that fail ``rules`` are moved to quarantine, so the defects they caused, such as
    a missing flight number, do not recur as long as refreshes use the same rules.

    Rows are saved before they are removed from a table. The dimensions are written last because
    they are needed to resolve the old keys. An interrupted run can therefore be safely rerun.
    """
    silver = warehouse.read(tables.silver)
    if not rules.invalid(silver).isEmpty():
        upsert_quarantine(warehouse, silver, tables.quarantine, rules)
        mark_pending_if_tracked(warehouse, tables.silver, rules.invalid(silver))
        warehouse.replace(tables.silver, rules.valid(silver), ["event_id"])
    repaired_star, rejected_facts = repair_star_schema(
        Star(*map(warehouse.read, tables.star)), silver
    )
    warehouse.upsert(
        tables.rejected_facts, rejected_facts, ["rejection_id"], deduplicated=True
    )
    _replace_star(warehouse, repaired_star, tables)
    return report_row_counts(warehouse, *tables.star, tables.rejected_facts)


def rebuild(
    warehouse: Warehouse, tables: TableNames = TABLES, rules: RuleSet = EVENT_RULES
) -> dict[str, int]:
    """Rebuild silver, quarantine and the star schema from bronze alone, and return row counts.

    This applies rule changes retroactively, which a refresh cannot do because it never deletes
    rows. Events previously recovered from quarantine must be replayed afterwards.
    """
    records = warehouse.read(tables.bronze)
    cleaned = events.clean_events(records, rules)
    rejected = events.quarantine_rows(records, rules)
    existing = warehouse.read_or_empty(tables.silver, cleaned.schema)
    mark_pending_if_tracked(warehouse, tables.silver, existing.unionByName(cleaned))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.silver, cleaned, ["event_id"]),
        lambda: warehouse.replace(tables.quarantine, rejected, ["quarantine_id"]),
    )
    with cached(get_current_state(warehouse.read(tables.silver))) as bookings:
        _replace_star(warehouse, build_star_schema(bookings), tables)
    return report_row_counts(warehouse, *tables.refreshed)


def _replace_star(warehouse: Warehouse, star: Star, tables: TableNames) -> None:
    """Overwrite the facts, then the dimensions. Keys may not match until all three are written."""
    warehouse.replace(tables.facts, star.fact_booking, ["booking_id"])
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.dates, star.dim_date, ["date_key"]),
        lambda: warehouse.replace(tables.flights, star.dim_flight, ["flight_key"]),
    )
