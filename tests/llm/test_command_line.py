"""Tests for the corpus operators' command-line interface."""

from eventmart.llm.__main__ import main
from eventmart.llm.queries import benchmark_leaks
from tests.builders import collect_tuples


def test_cli_writes_full_query_result(spark, sample_dataset, tmp_path):
    output = str(tmp_path / "leaks")
    main(["benchmark_leaks", "--dataset", sample_dataset, "--output", output])
    assert collect_tuples(spark.read.parquet(output)) == collect_tuples(
        benchmark_leaks(spark, sample_dataset)
    )
