"""Table names used by the jobs."""

from __future__ import annotations

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class TableNames:
    """Names of the tables in a warehouse."""

    bronze: str = "bronze_events"
    silver: str = "silver_events"
    quarantine: str = "quarantined_events"
    dates: str = "dim_date"
    flights: str = "dim_flight"
    facts: str = "fact_booking"
    history: str = "booking_history"
    rejected_facts: str = "rejected_facts"
    withdrawn: str = "withdrawn_events"
    changes: str = "event_changes"
    activity: str = "hourly_activity"
    states: str = "booking_states"

    @property
    def star(self) -> tuple[str, str, str]:
        """The star schema tables: the two dimensions, then the fact table."""
        return self.dates, self.flights, self.facts

    @property
    def refreshed(self) -> tuple[str, ...]:
        """The six tables written by a refresh, in write order."""
        return self.bronze, self.silver, self.quarantine, *self.star

    def within(self, namespace: str) -> TableNames:
        """Return the table names qualified with a namespace, such as ``main.sales``."""
        return TableNames(*(f"{namespace}.{name}" for name in astuple(self)))


TABLES = TableNames()
