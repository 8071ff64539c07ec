"""Run a corpus operator on a data folder, and show or save its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siltworks.llm import queries
from siltworks.session import build_session

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.page_languages,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.token_digests,
    queries.archived_pages,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="siltworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents, labels, benchmark and pages",
        )
        subparser.add_argument(
            "--output", help="a new folder in which to save the result as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.job(spark or build_session(args.job.__name__), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)
