"""Compare a query's rows with those of a SQL statement that DuckDB runs on the same tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

# The engines may differ in the last bits of a quotient.
DOUBLE_DIGITS = 11


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB in which each table of the dataset is a view under its name."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Both give the same columns, and the same rows equally often in any order."""
    with connect_duckdb(folder) as connection:
        connection.register("actual", result.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        assert result.columns == connection.table("expected").columns

        columns = ", ".join(
            (
                f"printf('%.{DOUBLE_DIGITS}g', \"{field.name}\"::DOUBLE + 0.0)"
                if isinstance(field.dataType, DoubleType)
                else f'"{field.name}"'
            )
            for field in result.schema
        )

        def only_in(one: str, other: str) -> list[tuple]:
            rest = (
                f"SELECT {columns} FROM {one} EXCEPT ALL SELECT {columns} FROM {other}"
            )
            return connection.execute(rest).fetchmany(3)

        unexpected = only_in("actual", "expected")
        missing = only_in("expected", "actual")
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"
