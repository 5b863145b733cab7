"""Declarative table-level data quality checks, evaluated in one query and enforced as a gate."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.frames import union_all
from eventmart.session import SHUFFLE_PARTITIONS, collect_to_local_relation
from eventmart.sizing import small_tasks, estimate_task_count

Tables = Mapping[str, DataFrame]


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, columns))


def any_negative(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is negative. Null and NaN do not count as negative."""
    return reduce(operator.or_, (F.col(name) < 0 for name in columns)).eqNullSafe(True)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``. Nulls compare equal."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count")).where("row_count > 1")


def find_orphan_keys(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the distinct child keys missing from the parent, with optional ``aggregates``.

    A key containing a null never matches. Both sides are reduced to one row per key before the
    join, which avoids skew.
    """
    _require_same_column_count(columns, parent_columns)
    child_keys = (
        child.groupBy(*columns).agg(*aggregates)
        if aggregates
        else child.select(*columns).distinct()
    )
    parent_keys = parent.select(*parent_columns).toDF(*columns).distinct()
    return child_keys.join(parent_keys, list(columns), "left_anti")


def _require_same_column_count(
    columns: Sequence[str], parent_columns: Sequence[str]
) -> None:
    if len(columns) != len(parent_columns):
        raise ValueError(
            f"Cannot pair columns {list(columns)} with {list(parent_columns)}"
        )


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on the table named ``table``."""

    kind: ClassVar[str]
    table: str

    @abstractmethod
    def describe(self, violation_count: int) -> str:
        """Return the error message for the given number of violations."""


class RowCheck(Check):
    """A check computed by a single aggregate. Row checks on the same table share one scan."""

    @abstractmethod
    def measure(self) -> Column:
        """Return an aggregate expression that counts violations."""


class KeyCheck(Check):
    """A check that requires grouping or joining by a key."""

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class NotEmpty(RowCheck):
    """Counts one violation if the table is empty."""

    kind = "not_empty"

    def measure(self) -> Column:
        return (F.count("*") == 0).cast("bigint")

    def describe(self, violation_count: int) -> str:
        return f"{self.table} has no rows"


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Counts the rows with a null in any of the columns."""

    kind = "not_null"
    columns: Sequence[str]

    def measure(self) -> Column:
        return F.count_if(any_null(self.columns))

    def describe(self, violation_count: int) -> str:
        return f"{self.table} has {violation_count} row(s) with a null in ({', '.join(self.columns)})"


@dataclass(frozen=True)
class NonNegative(RowCheck):
    """Counts the rows with a negative value in any of the columns."""

    kind = "non_negative"
    columns: Sequence[str]

    def measure(self) -> Column:
        return F.count_if(any_negative(self.columns))

    def describe(self, violation_count: int) -> str:
        return f"{self.table} has {violation_count} row(s) below zero in ({', '.join(self.columns)})"


@dataclass(frozen=True)
class Unique(KeyCheck):
    """Counts the keys that have duplicates, not the duplicate rows."""

    kind = "unique"
    columns: Sequence[str]

    def offenders(self, tables: Tables) -> DataFrame:
        return repeated_keys(tables[self.table], self.columns)

    def describe(self, violation_count: int) -> str:
        return f"{self.table} has {violation_count} repeated value(s) of ({', '.join(self.columns)})"


@dataclass(frozen=True)
class ForeignKey(KeyCheck):
    """Counts the distinct keys missing from the parent table. Null keys always count as missing."""

    kind = "foreign_key"
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]

    def __post_init__(self) -> None:
        _require_same_column_count(self.columns, self.parent_columns)

    def offenders(self, tables: Tables) -> DataFrame:
        child = tables[self.table]
        parent = tables[self.parent]
        return find_orphan_keys(child, self.columns, parent, self.parent_columns)

    def describe(self, violation_count: int) -> str:
        columns = ", ".join(self.columns)
        return f"{self.table} has {violation_count} value(s) of ({columns}) missing from {self.parent}"


class DataQualityError(Exception):
    """A table check failed. ``report`` holds all check results, including those after it."""

    def __init__(self, message: str, check_number: int, report: DataFrame) -> None:
        super().__init__(message)
        self.check_number = check_number
        self.report = report


def build_check_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, numbered from 1, with its violation count. Failures don't raise."""

    def build_result(
        check_number: int, check: Check, violation_count: Column
    ) -> Column:
        return F.struct(
            F.lit(check_number).alias("check_number"),
            F.lit(check.table).alias("table_name"),
            F.lit(check.kind).alias("check_type"),
            violation_count.alias("violation_count"),
        )

    violation_dfs: list[DataFrame] = []
    key_results: list[Column] = []
    row_results: dict[str, list[Column]] = defaultdict(list)
    for check_number, check in enumerate(checks, start=1):
        if isinstance(check, RowCheck):
            row_results[check.table].append(
                build_result(check_number, check, check.measure())
            )
        else:
            violation_dfs.append(
                check.offenders(tables).select(F.lit(check_number).alias("failed"))
            )
            key_results.append(
                build_result(
                    check_number, check, F.count_if(F.col("failed") == check_number)
                )
            )
    scans = [(tables[name], results) for name, results in row_results.items()]
    if violation_dfs:
        scans.append((union_all(violation_dfs), key_results))

    result_dfs = [df.agg(F.array(*results).alias("outcomes")) for df, results in scans]
    sorted_results = union_all(result_dfs).agg(
        F.sort_array(F.flatten(F.collect_list("outcomes"))).alias("outcomes")
    )
    first_failure = F.get(
        F.filter("outcomes", lambda result: result.violation_count > 0), 0
    )
    return sorted_results.select(
        F.inline("outcomes"), first_failure.check_number.alias("first_failure")
    ).select(
        "check_number",
        "table_name",
        "check_type",
        "violation_count",
        (F.col("violation_count") == 0).alias("passed"),
        F.col("check_number")
        .eqNullSafe(F.col("first_failure"))
        .alias("is_first_failure"),
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Eagerly evaluate :func:`build_check_report`, with a bounded number of keys per task."""
    report = build_check_report(tables, checks)
    shuffle_partitions = int(report.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    with small_tasks(
        report.sparkSession,
        max(shuffle_partitions, estimate_task_count(*tables.values())),
    ):
        return collect_to_local_relation(report)


def enforce(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and raise :class:`DataQualityError` for the first failure.

    Returns the evaluated :func:`build_check_report` result if all checks pass.
    """
    report = run_checks(tables, checks)
    failure = report.where("is_first_failure").first()
    if failure:
        message = checks[failure.check_number - 1].describe(failure.violation_count)
        raise DataQualityError(message, failure.check_number, report)
    return report
