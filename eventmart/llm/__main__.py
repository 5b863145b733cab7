"""Apply one corpus operator to a dataset folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventmart.llm import queries
from eventmart.session import create_session

QUERIES = (
    queries.license_findings,
    queries.simhash_groups,
    queries.personal_data,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.sampled_segmentations,
    queries.deduplicated_lines,
    queries.benchmark_leaks,
    queries.secret_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="eventmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--dataset", required=True, help="the folder of <table>.parquet files"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    options.query(spark, options.dataset).write.parquet(options.output)


if __name__ == "__main__":
    main()
