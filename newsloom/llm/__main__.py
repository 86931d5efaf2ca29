"""Run a training-data query on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from newsloom.llm import queries
from newsloom.session import build_session

QUERIES = (
    queries.document_languages,
    queries.texts_without_boilerplate,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secret_spans,
    queries.quality_sample,
    queries.text_likelihoods,
    queries.piece_encodings,
    queries.token_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(prog="python -m newsloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="a folder of NAME.parquet tables")
        subparser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
