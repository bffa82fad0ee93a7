"""Apply one operator to a whole table of a data folder and save the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.llm import queries
from ordermill.session import build_session

REPORTS = (
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_overlaps,
    queries.pii_surrogates,
    queries.byte_bpe_round_trip,
    queries.token_file_index,
    queries.top_inner_products,
    queries.warc_revisits,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m ordermill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("data", help="the folder that holds the Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
