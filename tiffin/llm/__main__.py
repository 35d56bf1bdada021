"""CLI entry point: `python -m tiffin.llm <job> --tables <folder> [--to <folder>]`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiffin.catalog import get_job_summary
from tiffin.llm.jobs import JOBS
from tiffin.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a Spark session if none is provided."""
    parser = ArgumentParser(
        prog="tiffin.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job).replace("%", "%%")
        )
        job_parser.add_argument(
            "--tables",
            required=True,
            help="folder with documents, pages or embeddings as Parquet",
        )
        job_parser.add_argument(
            "--to",
            help="new folder for the result; without it the first rows are shown",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(spark or build_session(), args.tables)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
