"""Tests that each query with a SQL spec matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from eventmart.cli import QUERIES
from eventmart.specs import load_spec_sql
from tests.builders import make_df
from tests.comparing import assert_matches_sql

PACKAGES = {
    name: query.__module__.removesuffix(".queries") for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files(PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(spark, dataset, name):
    assert_matches_sql(
        QUERIES[name](spark, dataset), load_spec_sql(PACKAGES[name], name), dataset
    )


def test_only_approximate_and_ml_queries_lack_sql_spec():
    exempt_packages = ("eventmart.models", "eventmart.monitoring")
    missing_specs = {
        name for name in QUERIES if PACKAGES[name] not in exempt_packages
    } - set(QUERIES_WITH_SQL)
    assert missing_specs == {"airport_hub_rank"}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_spec_handles_empty_tables(spark, empty_dataset, name):
    expected_rows = 12 if name == "approx_column_profile" else 0
    assert QUERIES[name](spark, empty_dataset).toArrow().num_rows == expected_rows


@pytest.mark.parametrize(
    "rows", ["(1, 0.5)", "(1, 0.5), (1, 0.50001)", "(1, 0.5), (NULL, 0.5)"]
)
def test_comparison_detects_missing_duplicate_or_changed_value(
    spark, empty_dataset, rows
):
    result_df = make_df(spark, "id int, share double", (1, 0.5), (1, 0.5))
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result_df, f"FROM (VALUES {rows}) AS t(id, share)", empty_dataset
        )
