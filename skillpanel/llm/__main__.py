"""Run a corpus job: ``python -m skillpanel.llm JOB --tables DIR --output DIR``."""

import argparse
import sys
from collections.abc import Sequence

from skillpanel.cli import run_in_session
from skillpanel.llm.jobs import JOBS
from skillpanel.sources.tables import store_table


def main(argv: Sequence[str] | None = None) -> int:
    """Store one job's result as ``<output>/<job>.parquet`` and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="skillpanel.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.add_argument("--tables", required=True, metavar="DIR")
        command.add_argument("--output", required=True, metavar="DIR")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    name = f"{args.job.__name__}.parquet"
    return run_in_session(
        lambda s: store_table(args.job(s, args.tables), args.output, name)
    )


if __name__ == "__main__":
    sys.exit(main())
