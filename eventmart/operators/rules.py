"""Named row-level validation rules for quarantining invalid rows instead of failing the job."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.text import concat_matching_names

Conditions = Mapping[str, Column | str]


@dataclass(frozen=True)
class RuleSet:
    """Conditions a valid row must meet, as Columns or SQL strings. A null result is a failure."""

    conditions: Conditions

    def __post_init__(self) -> None:
        for name in self.conditions:
            if not name or "," in name:
                raise ValueError(f"A rule needs a name without commas, not {name!r}")

    @property
    def names(self) -> list[str]:
        return list(self.conditions)

    def extend(self, extra_rules: Conditions) -> RuleSet:
        """Return a new rule set with ``extra_rules`` appended."""
        duplicate_names = [name for name in extra_rules if name in self.conditions]
        if duplicate_names:
            raise ValueError(f"Rule names already in use: {', '.join(duplicate_names)}")
        return RuleSet({**self.conditions, **extra_rules})

    def passes(self, name: str) -> Column:
        """Return whether a row passes the named rule. Never null."""
        condition = self.conditions[name]
        return (
            F.expr(condition) if isinstance(condition, str) else condition
        ).eqNullSafe(True)

    def all_pass(self) -> Column:
        """Return whether a row passes every rule, short-circuiting on the first failure."""
        return reduce(operator.and_, map(self.passes, self.conditions), F.lit(True))

    def failure_text(self) -> Column:
        """Return comma-separated failed rule names in declaration order. Empty for a valid row."""
        return concat_matching_names(
            {name: ~self.passes(name) for name in self.conditions}
        )

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add ``failed_rules``, an array of all failed rule names, and ``is_valid``."""
        failed_rules = F.col("failed_rules")
        # Splitting a string supports codegen, unlike filtering an array with a lambda.
        failed_rules_array = F.when(failed_rules == "", F.array()).otherwise(
            F.split(failed_rules, ",")
        )
        return df.withColumn("failed_rules", self.failure_text()).withColumns(
            {"failed_rules": failed_rules_array, "is_valid": failed_rules == ""}
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with their columns unchanged."""
        return df.where(self.all_pass())

    def invalid(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail any rule, annotated with their failed rules."""
        return self.annotate(df.where(~self.all_pass()))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into valid and invalid rows. Each row is in exactly one of the two."""
        return self.valid(df), self.invalid(df)
