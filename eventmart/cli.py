"""Run the booking jobs from a shell or a scheduler. A failed table check exits with status 1."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventmart.audits import queries as audit_queries
from eventmart.bookings import queries as booking_queries
from eventmart.bookings.changes import is_change_feed
from eventmart.bookings.events import EVENT_RULES
from eventmart.bookings.star import Star
from eventmart.models import queries as model_queries
from eventmart.monitoring import queries as monitoring_queries
from eventmart.operators.checks import DataQualityError
from eventmart.operators.rules import RuleSet
from eventmart.plans import archive, backfill, maintenance, stages, withdrawal
from eventmart.plans import queries as plan_queries
from eventmart.plans.refresh import refresh, refresh_incrementally
from eventmart.plans.tables import TABLES, TableNames
from eventmart.reports import queries as report_queries
from eventmart.reports.routes import route_performance
from eventmart.session import create_session
from eventmart.sources.dataset import stream_events
from eventmart.sources.parquet import ParquetCatalog, ParquetWarehouse
from eventmart.sources.warehouse import CatalogWarehouse, Warehouse
from eventmart.streaming import activity, bookings, chain, cleaning
from eventmart.streaming.runner import StreamRunner, await_queries

QUERY_MODULES = (
    booking_queries,
    plan_queries,
    audit_queries,
    report_queries,
    monitoring_queries,
    model_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
}

# Each streaming job, with the tables that it writes unless others are named.
STREAMS = {
    "quality-split": (
        cleaning.start_quality_split,
        ("valid_events", "rejected_events"),
    ),
    "silver": (cleaning.start_silver_upsert, (TABLES.silver, TABLES.quarantine)),
    "change-feed": (
        cleaning.start_change_feed,
        (TABLES.silver, TABLES.quarantine, TABLES.changes),
    ),
    "current-state": (bookings.start_current_state, (TABLES.states,)),
    "route-report": (
        bookings.start_route_report,
        ("reported_bookings", "route_report"),
    ),
    "hourly-activity": (activity.start_hourly_activity, (TABLES.activity,)),
    "quick-cancellations": (
        activity.start_quick_cancellations,
        ("quick_cancellations",),
    ),
}


@dataclass(frozen=True)
class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    spark: SparkSession
    options: Namespace

    def refresh(self) -> None:
        """Run the four stages, from new landing files to a checked star."""
        job = refresh_incrementally if self.options.incremental else refresh
        result = job(self._warehouse, *self._folders, self._tables, self._rules)
        _print_counts(result.row_counts)
        result.raise_if_failed()

    def ingest_bronze(self) -> None:
        """Append the landing files that the checkpoint has not seen to bronze."""
        bronze = self._tables.bronze
        step = self.options.files_per_batch
        _print_counts(
            stages.ingest_bronze(self._warehouse, *self._folders, bronze, step)
        )

    def build_silver(self) -> None:
        """Upsert the clean events of bronze into silver, and the others into quarantine."""
        names = self._tables.bronze, self._tables.silver, self._tables.quarantine
        _print_counts(stages.build_silver(self._warehouse, *names, self._rules))

    def build_gold(self) -> None:
        """Upsert the current state of every booking into the star."""
        _print_counts(
            stages.build_gold(self._warehouse, self._tables.silver, *self._tables.star)
        )

    def validate_gold(self) -> None:
        """Run the table checks on the star."""
        report = stages.validate_gold(self._warehouse, *self._tables.star)
        print(f"All {report.count()} checks passed")

    def replay_quarantine(self) -> None:
        """Repair harmless faults of quarantined events, and add the recovered ones to silver."""
        rejected = self._warehouse.read(self._tables.quarantine)
        recovered = maintenance.replay_quarantine(
            self._warehouse, rejected, tables=self._tables, rules=self._rules
        )
        print(f"Recovered {recovered.count()} event(s)")

    def repair_gold(self) -> None:
        """Mend a star that fails its checks, and set aside the fact rows that cannot stay."""
        _print_counts(
            maintenance.repair_gold(self._warehouse, self._tables, self._rules)
        )

    def rebuild(self) -> None:
        """Derive silver, quarantine and the star anew from bronze, after the rules have changed."""
        _print_counts(maintenance.rebuild(self._warehouse, self._tables, self._rules))

    def build_history(self) -> None:
        """Write the versions of every booking."""
        names = self._tables.silver, self._tables.history
        _print_counts(maintenance.build_history(self._warehouse, *names))

    def archive(self) -> None:
        """Move the bookings that depart before a day from every layer to archive tables."""
        day = self.options.before
        _print_counts(
            archive.archive_departed(self._warehouse, day, self._tables, self._rules)
        )

    def withdraw(self) -> None:
        """Take files back out of every layer, and restore what their records displaced."""
        warehouse, tables = self._warehouse, self._tables
        if self.options.file:
            files = self.spark.createDataFrame(
                list(zip(self.options.file)), "_source_file string"
            )
        else:
            files = withdrawal.find_mostly_invalid_files(
                warehouse.read(tables.bronze), self._rules
            )
        counts = withdrawal.withdraw_files(warehouse, files, tables, self._rules)
        for table, (before, after) in counts.items():
            print(f"{table}: {before} -> {after} row(s)")

    def add_field(self) -> None:
        """Declare a further event field, and fill it in from the files that were loaded."""
        field = self.options.landing, self.options.name, self.options.type
        _print_counts(
            backfill.add_field(self._warehouse, *field, self._tables, self._rules)
        )

    def stream_chain(self) -> None:
        """Stream landing files through bronze and silver into hourly activity and states."""
        runner = StreamRunner(self.options.checkpoint, self.options.interval)
        chain.run_streaming_pipeline(
            self._warehouse, self.options.landing, runner, self._tables, self._rules
        )

    def stream(self) -> None:
        """Keep tables current from a stream of events."""
        start, tables = STREAMS[self.options.job]
        if start.__module__ == cleaning.__name__:
            start = partial(start, rules=self._rules)
        elif self.options.rule:
            raise SystemExit(
                f"{self.options.job} reads clean events and takes no --rule"
            )
        runner = StreamRunner(self.options.checkpoint, self.options.interval)
        if self.options.source:
            events = self._warehouse.read_stream(self.options.source)
        else:
            events = stream_events(self.spark, self.options.inbox)
        if is_change_feed(events) and start.__module__ == bookings.__name__:
            start = partial(start, feed=self.options.source)
        started = start(
            events, self._warehouse, *(self.options.into or tables), runner=runner
        )
        await_queries(*(started if isinstance(started, tuple) else [started]))

    def route_report(self) -> None:
        """Report active bookings and revenue by month, route and flight."""
        self._deliver(
            route_performance(Star(*map(self._warehouse.read, self._tables.star)))
        )

    def sql(self) -> None:
        """Run a file of Spark SQL that sees the tables under their default names."""
        for role, table in asdict(self._tables).items():
            if self._warehouse.exists(table):
                self._warehouse.read(table).createOrReplaceTempView(
                    getattr(TABLES, role)
                )
        self._deliver(self.spark.sql(self.options.file.read_text(encoding="utf-8")))

    def query(self) -> None:
        """Run a report, audit, model or trial job on a folder of exported tables."""
        self._deliver(QUERIES[self.options.name](self.spark, self.options.dataset))

    @property
    def _warehouse(self) -> Warehouse:
        if self.options.warehouse:
            return ParquetWarehouse(self.spark, self.options.warehouse)
        if self.options.table_format == "parquet":
            return ParquetCatalog(self.spark)
        return CatalogWarehouse(self.spark, self.options.table_format)

    @property
    def _tables(self) -> TableNames:
        names = TableNames(*(getattr(self.options, role) for role in asdict(TABLES)))
        return names.within(self.options.namespace) if self.options.namespace else names

    @property
    def _folders(self) -> tuple[str, str]:
        return self.options.landing, self.options.checkpoint

    @property
    def _rules(self) -> RuleSet:
        return EVENT_RULES.extend(dict(self.options.rule))

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    tables, load, rules, output = (ArgumentParser(add_help=False) for _ in range(4))
    storage = tables.add_mutually_exclusive_group(required=True)
    storage.add_argument(
        "--warehouse", metavar="FOLDER", help="keep the tables as Parquet here"
    )
    storage.add_argument(
        "--table-format", help="keep them in the catalog, in this format"
    )
    names = tables.add_argument_group("table names")
    names.add_argument("--namespace", help="the catalog schema that holds the tables")
    for role, name in asdict(TABLES).items():
        names.add_argument(
            f"--{_to_kebab_case(role)}", metavar="TABLE", default=name, help=name
        )
    load.add_argument("--landing", required=True, help="the folder of JSON Lines files")
    load.add_argument(
        "--checkpoint", required=True, help="the folder that tracks loaded files"
    )
    rules.add_argument(
        "--rule",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="add a rule",
    )
    output.add_argument(
        "--output", help="write all rows to this new folder instead of a preview"
    )

    parser = ArgumentParser(prog="eventmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        method: Callable[[Commands], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = _to_kebab_case(method.__name__)
        summary = method.__doc__
        command = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.set_defaults(method=method)
        return command

    whole = add(Commands.refresh, tables, load, rules)
    whole.add_argument(
        "--incremental", action="store_true", help="clean only new bronze rows"
    )
    ingest = add(Commands.ingest_bronze, tables, load)
    ingest.add_argument(
        "--files-per-batch", type=int, help="commit a large backlog in such steps"
    )
    add(Commands.build_silver, tables, rules)
    add(Commands.build_gold, tables)
    add(Commands.validate_gold, tables)
    add(Commands.replay_quarantine, tables, rules)
    add(Commands.repair_gold, tables, rules)
    add(Commands.rebuild, tables, rules)
    add(Commands.build_history, tables)
    expiry = add(Commands.archive, tables, rules)
    expiry.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    files = add(Commands.withdraw, tables, rules).add_mutually_exclusive_group(
        required=True
    )
    files.add_argument("--file", nargs="+", help="these values of _source_file")
    files.add_argument(
        "--mostly-invalid", action="store_true", help="those with over half invalid"
    )
    field = add(Commands.add_field, tables, rules)
    field.add_argument("name")
    field.add_argument("type", help="a Spark SQL type, such as string")
    field.add_argument(
        "--landing", required=True, help="the folder of the loaded files"
    )
    live = add(Commands.stream_chain, tables, load, rules)
    live.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    stream = add(Commands.stream, tables, rules)
    stream.add_argument("job", choices=STREAMS)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", metavar="TABLE", help="follow this append-only table"
    )
    source.add_argument(
        "--inbox", metavar="FOLDER", help="follow this folder of Parquet files"
    )
    stream.add_argument(
        "--into", nargs="+", metavar="TABLE", help="the tables to write"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="a folder for this job alone"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    add(Commands.route_report, tables, output)
    add(Commands.sql, tables, output).add_argument("file", type=Path)
    query = add(Commands.query, output)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument(
        "--dataset", required=True, help="the folder of <table>.parquet files"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options.method(
            Commands(SparkSession.getActiveSession() or create_session(), options)
        )
    except DataQualityError as failure:
        print(f"Check {failure.check_number} failed: {failure}", file=sys.stderr)
        return 1
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _print_counts(row_counts: dict[str, int]) -> None:
    for table, rows in row_counts.items():
        print(f"{table}: {rows} row(s)")
