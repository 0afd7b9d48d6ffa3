"""Run a corpus query from the command line, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lendloom.llm import queries
from lendloom.session import build_session

_QUERIES = (
    queries.source_mix,
    queries.secret_spans,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.nearest_neighbours,
    queries.jaccard_components,
    queries.packed_pieces,
    queries.exact_duplicates,
    queries.license_matches,
    queries.personal_data_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="folder of the source tables"
        )
        command.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
