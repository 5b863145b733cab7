"""Validate and deduplicate bronze rows as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.bookings import events
from eventmart.bookings.changes import event_changes, deduplicate_per_load
from eventmart.bookings.events import EVENT_RULES
from eventmart.bookings.schema import EVENT_FIELDS, get_added_fields
from eventmart.operators.frames import empty_dataframe
from eventmart.operators.rules import RuleSet
from eventmart.plans.stages import upsert_events, upsert_quarantine
from eventmart.session import cached, run_concurrently
from eventmart.sources.warehouse import Batch, Warehouse
from eventmart.streaming.runner import StreamRunner


def start_quality_split(
    bronze: DataFrame,
    warehouse: Warehouse,
    valid_table: str,
    rejected_table: str,
    runner: StreamRunner,
    rules: RuleSet = EVENT_RULES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each normalized row to the valid table, or with its failed rules to the rejected one.

    Rows are not deduplicated. Each table has its own query, so that Spark's sink guarantees
    exactly-once delivery to both.
    """
    valid, rejected = rules.split(events.normalize(bronze))
    valid_query = runner.branch("valid").append(valid, warehouse, valid_table)
    try:
        return valid_query, runner.branch("rejected").append(
            rejected, warehouse, rejected_table
        )
    except Exception:
        valid_query.stop()
        raise


def split_summary(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count valid and rejected rows per ingestion date and combination of failed rules."""
    reasons = rejected.select("_ingestion_date", F.array_join("failed_rules", ","))
    outcomes = valid.select("_ingestion_date", F.lit("").alias("failed_rules")).union(
        reasons
    )
    return outcomes.groupBy("_ingestion_date", "failed_rules").agg(
        (F.col("failed_rules") == "").alias("is_valid"), F.count("*").alias("row_count")
    )


def start_silver_upsert(
    bronze: DataFrame,
    warehouse: Warehouse,
    silver_table: str,
    quarantine_table: str,
    runner: StreamRunner,
    rules: RuleSet = EVENT_RULES,
) -> StreamingQuery:
    """Incrementally upsert into silver and quarantine without rereading earlier bronze rows.

    A row replaces the stored one only if it ranks higher in the deduplication order.
    The silver table serves as the state, which avoids duplicating it in the state store.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_newer(
                warehouse, events.valid_events(batch_df, rules), silver_table
            ),
            lambda: upsert_quarantine(warehouse, batch_df, quarantine_table, rules),
        )

    return runner.for_each_batch(bronze, process_batch)


def start_change_feed(
    bronze: DataFrame,
    warehouse: Warehouse,
    silver_table: str,
    quarantine_table: str,
    feed_table: str,
    runner: StreamRunner,
    rules: RuleSet = EVENT_RULES,
    compared: Sequence[str] = EVENT_FIELDS,
) -> StreamingQuery:
    """Upsert like :func:`start_silver_upsert`, and publish a change feed for downstream streams.

    A redelivery appends nothing, and a correction retracts the version it replaces; see
    :mod:`eventmart.bookings.changes`. ``published_at`` is the append time. Each batch is appended
    to the feed idempotently before the silver upsert, so a replay neither loses nor duplicates
    changes. The feed captures only changes made by this job, and only the standard fields.
    """
    key = ["event_id"]

    def build_changes(versions: DataFrame, stored: DataFrame) -> DataFrame:
        changes = event_changes(warehouse.by_key(versions, key), stored, compared)
        projected = changes.drop(*get_added_fields(versions.columns))
        return projected.withColumn("published_at", F.current_timestamp())

    def publish_and_upsert(valid: DataFrame, batch: Batch) -> None:
        with cached(deduplicate_per_load(valid)) as versions:
            stored = warehouse.read_or_empty(silver_table, valid.schema, key)
            warehouse.append(feed_table, build_changes(versions, stored), batch)
            _upsert_newer(warehouse, versions, silver_table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch.of_stream(batch_df, batch_id)
        run_concurrently(
            warehouse.spark,
            lambda: publish_and_upsert(events.valid_events(batch_df, rules), batch),
            lambda: upsert_quarantine(warehouse, batch_df, quarantine_table, rules),
        )

    if not warehouse.exists(feed_table):
        # Seed the feed with a snapshot of silver, so that replaying the feed reproduces the table.
        snapshot = warehouse.read_or_empty(silver_table, bronze.schema)
        warehouse.replace(
            feed_table,
            build_changes(snapshot, empty_dataframe(warehouse.spark, snapshot.schema)),
        )
    return runner.for_each_batch(bronze, process_batch)


def _upsert_newer(warehouse: Warehouse, valid: DataFrame, silver_table: str) -> None:
    sort_columns = events.get_delivery_sort_columns(valid.columns)
    upsert_events(
        warehouse, events.get_latest_deliveries(valid), silver_table, sort_columns
    )
