"""Command-line entry point: ``python -m carestrata.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from carestrata.llm.jobs import JOBS
from carestrata.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="carestrata.llm", description="Run one corpus operator as a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet or embeddings.parquet",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
