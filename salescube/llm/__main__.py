"""Run one corpus job from the command line: ``python -m salescube.llm JOB FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salescube.llm.queries import JOBS
from salescube.runtime.scratch import write_table
from salescube.runtime.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="salescube.llm",
        description="Prepare a text corpus for training.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "folder",
        help="holds documents.parquet, and labels.parquet or benchmark.parquet if needed",
    )
    parser.add_argument("output", help="Parquet folder that gets the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    write_table(
        JOBS[args.job](spark or build_session(args.master), args.folder), args.output
    )


if __name__ == "__main__":
    main()
