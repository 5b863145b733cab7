"""Take faulty files back out of every layer, and restore what their records displaced.

Only the events that the files delivered, and those events' bookings, are worked out again. Bronze
changes last, and until then names all of them, so a stopped run is completed by running it again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.bookings.events import (
    EVENT_RULES,
    get_latest_deliveries,
    normalize,
    valid_events,
)
from eventmart.bookings.schema import get_added_fields
from eventmart.bookings.star import fact_rows
from eventmart.bookings.state import get_current_state_for_bookings
from eventmart.operators.joins import semi_join, anti_join
from eventmart.operators.merge import DELETE_FLAG_COLUMN
from eventmart.operators.rules import RuleSet
from eventmart.plans import stages
from eventmart.plans.tables import TABLES, TableNames
from eventmart.plans.touched import mark_pending_if_tracked
from eventmart.session import cached, materialize, run_concurrently
from eventmart.sources.warehouse import Batch, Warehouse

SOURCE_FILE_KEY = ["_source_file"]


def find_mostly_invalid_files(
    bronze: DataFrame, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """The ``_source_file`` of each file in which over half the rows, repeats included, fail."""
    is_bad = 2 * F.count_if(~rules.all_pass()) > F.count("*")
    return (
        normalize(bronze)
        .groupBy(SOURCE_FILE_KEY)
        .agg(is_bad.alias("is_bad"))
        .where("is_bad")
        .select(SOURCE_FILE_KEY)
    )


def withdraw_files(
    warehouse: Warehouse,
    files: DataFrame,
    tables: TableNames = TABLES,
    rules: RuleSet = EVENT_RULES,
) -> dict[str, tuple[int, int]]:
    """Move all bronze rows of the ``_source_file`` values in ``files`` to the withdrawn table.

    Their events fall back to another delivery or disappear, and their quarantine rows go. A
    booking that is left without events or a flight number loses its fact row. The dimensions only
    gain members. Returns each table's row count before and after.
    """
    counted = [*tables.refreshed, tables.withdrawn]
    before = stages.report_row_counts(warehouse, *filter(warehouse.exists, counted))
    files, bronze = materialize(
        files.select(SOURCE_FILE_KEY).distinct()
    ), warehouse.read(tables.bronze)
    withdrawn = materialize(semi_join(bronze, files, SOURCE_FILE_KEY))

    def clear_quarantine() -> None:
        rest = anti_join(warehouse.read(tables.quarantine), files, SOURCE_FILE_KEY)
        warehouse.replace(tables.quarantine, rest, ["quarantine_id"])

    rows, digest = withdrawn.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(28)"))
    ).first()
    warehouse.append(tables.withdrawn, withdrawn, Batch(f"rows-{rows}-{digest or 0}"))
    if rows:
        run_concurrently(
            warehouse.spark,
            lambda: _recompute_affected_rows(
                warehouse, files, withdrawn, tables, rules
            ),
            clear_quarantine,
        )
        warehouse.replace(tables.bronze, anti_join(bronze, files, SOURCE_FILE_KEY))
    after = stages.report_row_counts(warehouse, *counted)
    return {table: (before.get(table, 0), after[table]) for table in counted}


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each booking's later fact row, or its removed one, with the ``change_type`` between them."""
    values = F.struct(*(name for name in after.columns if name != "booking_id"))
    change_type = (
        F.when(F.isnull("old"), "INSERT")
        .when(F.isnull("new"), "DELETE")
        .when(F.col("old") != F.col("new"), "UPDATE")
        .otherwise("UNCHANGED")
    )
    return (
        before.select("booking_id", values.alias("old"))
        .join(after.select("booking_id", values.alias("new")), "booking_id", "full")
        .withColumn("shown", F.coalesce("new", "old"))
        .select("booking_id", "shown.*", change_type.alias("change_type"))
    )


def _recompute_affected_rows(
    warehouse: Warehouse,
    files: DataFrame,
    withdrawn: DataFrame,
    tables: TableNames,
    rules: RuleSet,
) -> None:
    event_ids = valid_events(withdrawn, rules).select("event_id").distinct()
    delivered = valid_events(warehouse.read(tables.bronze), rules)
    deliveries = materialize(semi_join(delivered, event_ids, ["event_id"]))
    displaced = semi_join(warehouse.read(tables.silver), files, SOURCE_FILE_KEY)
    touched = materialize(
        deliveries.unionByName(displaced).select("booking_id").distinct()
    )
    mark_pending_if_tracked(warehouse, tables.silver, touched)

    restored = get_latest_deliveries(anti_join(deliveries, files, SOURCE_FILE_KEY))
    _upsert_or_delete(warehouse, tables.silver, displaced.select("event_id"), restored)
    with cached(
        get_current_state_for_bookings(touched, warehouse.read(tables.silver))
    ) as bookings:
        stages.upsert_dimensions(warehouse, bookings, tables.dates, tables.flights)
        facts = fact_rows(bookings, get_added_fields(bookings.columns))
        _upsert_or_delete(warehouse, tables.facts, touched, facts)


def _upsert_or_delete(
    warehouse: Warehouse, table: str, keys: DataFrame, rows: DataFrame
) -> None:
    """Give each of the keys its row, or remove it from the table if it has none."""
    updates = keys.join(
        rows.withColumn(DELETE_FLAG_COLUMN, F.lit(False)), keys.columns, "left"
    )
    warehouse.upsert(
        table,
        updates.fillna({DELETE_FLAG_COLUMN: True}),
        keys.columns,
        deduplicated=True,
    )
