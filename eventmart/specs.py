"""Reference SQL for validating query results on an independent engine.

Each package keeps its reference queries in its ``sql`` directory. They run on DuckDB against the
dataset's tables, registered by name, and favour readability over performance.
"""

from importlib.resources import files


def load_spec_sql(package: str, name: str) -> str:
    """Load a package's ``sql/<name>.sql`` query and prepend the shared CTEs."""
    shared_ctes = _read_sql_file("eventmart.bookings", "shared_steps")
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{_read_sql_file(package, name)})"


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
