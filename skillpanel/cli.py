"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skillpanel.audits.archives import validate_archives
from skillpanel.catalog import JOBS
from skillpanel.errors import InputError
from skillpanel.operators.wages import SURVEY_YEARS
from skillpanel.plans import deliveries
from skillpanel.plans.config import DIMENSIONS, MONTHLY, YEARLY, PanelConfig
from skillpanel.plans.folder_run import run_panel_from_folder
from skillpanel.plans.panel import WageSources, run_panel
from skillpanel.plans.panel_store import PanelStore
from skillpanel.plans.taxonomy import apply_taxonomy_file
from skillpanel.plans.wage_releases import refresh_survey
from skillpanel.runtime import clear_scratch
from skillpanel.session import build_session
from skillpanel.sources.folders import discover_files
from skillpanel.sources.layouts import POSTING_LAYOUT, SKILL_LAYOUT, Layout
from skillpanel.sources.side_files import read_predicted_wages, read_survey_cache
from skillpanel.sources.tables import read_postings_and_skills, read_table, store_table
from skillpanel.streaming import aggregates, appends, revisions
from skillpanel.streaming.running import read_inbox_stream

# Streaming job -> the tables it reads from the inbox directory.
STREAMS = {
    appends.archive_landing: ["feed_archives"],
    appends.survey_enrichment: ["postings"],
    aggregates.monthly_skill_counts: ["posting_skills"],
    aggregates.wage_moments: ["postings"],
    revisions.cluster_demand: ["postings", "posting_skills"],
    revisions.skill_weights: ["posting_skills"],
}


def numbers(text: str) -> tuple[int, ...]:
    """Parse comma-separated integers and inclusive ranges such as ``2007,2010-2020``."""
    ranges = [part.partition("-") for part in text.split(",") if part]
    return tuple(
        n for low, _, high in ranges for n in range(int(low), int(high or low) + 1)
    )


def _build_config(args: argparse.Namespace) -> PanelConfig:
    return PanelConfig(
        dims=tuple(args.dims),
        grain=args.grain,
        years=args.years,
        months=args.months,
        exclude_soc2=tuple(args.exclude_soc2),
        exclude_naics2=tuple(args.exclude_naics2),
        ad_wages=args.ad_wages,
    )


def _wages(spark: SparkSession, args: argparse.Namespace) -> WageSources:
    headers = (args.id_header, args.wage_header)
    return WageSources(
        predicted=[
            read_predicted_wages(spark, path, *headers) for path in args.predicted_wages
        ],
        survey=(
            read_survey_cache(spark, args.survey_cache) if args.survey_cache else None
        ),
    )


def _read_packed_table(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    if args.zips:
        return discover_files(spark, args.zips)
    return read_table(spark, args.packed_tables, table_name)


def _build_layouts(args: argparse.Namespace) -> tuple[Layout, Layout]:
    return (
        POSTING_LAYOUT.with_headers(posting_id=args.id_header),
        SKILL_LAYOUT.with_headers(posting_id=args.id_header),
    )


def panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the eight tab-separated tables of skill demand."""
    if args.tables and (args.debug or args.strict):
        raise InputError("--debug and --strict apply to archives, not to --tables")
    config = _build_config(args).for_debugging() if args.debug else _build_config(args)
    wage_sources = _wages(spark, args)
    if args.tables:
        run_panel(
            *read_postings_and_skills(spark, args.tables),
            config,
            args.output,
            wage_sources,
        )
    else:
        archives = _read_packed_table(spark, args, "feed_archives")
        deliveries.run_panel_from_archives(
            archives,
            config,
            args.output,
            wage_sources,
            args.strict,
            _build_layouts(args),
        )


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a panel as Parquet partitioned by year, skipping years that are already complete."""
    config = _build_config(args)
    panel_store = PanelStore(spark, args.output, config, _wages(spark, args))
    inputs = read_postings_and_skills(spark, args.tables)
    if args.replace:
        panel_store.load(*inputs, config.years, args.load_no)
    else:
        panel_store.resume(*inputs, args.load_no, args.years_per_step)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the posting and skill archives into Parquet tables partitioned by month."""
    deliveries.ingest_deliveries(
        _read_packed_table(spark, args, "feed_archives"),
        args.output,
        _build_layouts(args),
    )


def walk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the main panel for all feeds under a directory and report the status of every file."""
    file_report = run_panel_from_folder(spark, args.root, args.output)
    file_report.groupBy("is_archive", "is_chosen", "status").count().show()


def taxonomy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a skill taxonomy from text, tag the skill rows, and measure demand by category."""
    apply_taxonomy_file(
        args.file, *read_postings_and_skills(spark, args.tables), args.output
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report corrupt archives and malformed records."""
    report = validate_archives(
        _read_packed_table(spark, args, "feed_archives"), _build_layouts(args)
    )
    store_table(report, args.output, "archive_validation").groupBy(
        "status"
    ).count().show()


def wages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the cached wage survey from its yearly releases."""
    refresh_survey(
        _read_packed_table(spark, args, "survey_archives"), args.output, args.years
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a directory of Parquet tables."""
    job = JOBS[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.tables, args.output)
    else:
        result = job(spark, args.tables)
    store_table(result, args.output, f"{args.job}.parquet")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update an output table as Parquet files arrive under <inbox>/<table>."""
    build_stream = next(job for job in STREAMS if job.__name__ == args.job)
    inputs = [
        read_inbox_stream(spark, args.inbox, name, args.max_files)
        for name in STREAMS[build_stream]
    ]
    if build_stream is appends.survey_enrichment:
        if not args.survey_cache:
            raise InputError("this stream needs --survey-cache")
        inputs.append(read_survey_cache(spark, args.survey_cache))
    build_stream(*inputs, args.output).start(args.every).awaitTermination()


def _add_packed_inputs(
    parser: argparse.ArgumentParser, or_tables: bool = False
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--zips", nargs="+", metavar="DIR", help="folders of zip files, one a feed"
    )
    source_group.add_argument(
        "--packed-tables", metavar="DIR", help="folder of the archive tables"
    )
    if or_tables:
        source_group.add_argument(
            "--tables", metavar="DIR", help="folder of the Parquet tables"
        )


def _add_panel_settings(parser: argparse.ArgumentParser) -> None:
    defaults = PanelConfig()
    add = parser.add_argument
    add(
        "--dims",
        nargs="+",
        default=defaults.dims,
        help=f"any of {', '.join(DIMENSIONS)}",
    )
    add(
        "--grain",
        choices=[YEARLY, MONTHLY],
        default=defaults.grain,
        help="by year or by month",
    )
    add("--years", type=numbers, default=defaults.years, help="default: 2007,2010-2020")
    add("--months", type=numbers, default=defaults.months, help="default: 1-12")
    add(
        "--exclude-soc2",
        nargs="*",
        default=defaults.exclude_soc2,
        help="default: 55, military",
    )
    add("--exclude-naics2", nargs="*", type=int, default=defaults.exclude_naics2)
    add(
        "--ad-wages",
        action="store_true",
        help="use postings with pay, and summarize it",
    )
    add(
        "--predicted-wages",
        nargs="+",
        default=[],
        metavar="FILE",
        help="use postings they list",
    )
    add("--wage-header", default="PredWage", help="header of the predicted wage")
    add("--survey-cache", metavar="DIR", help="output folder of the wages command")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="skillpanel", description="Skill demand in job postings."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="List the named jobs.").set_defaults(action=None)
    subparsers = {}
    for action in (panel, store, ingest, walk, check, wages, taxonomy, run, stream):
        subparsers[action] = commands.add_parser(action.__name__, help=action.__doc__)
        subparsers[action].set_defaults(action=action)
        subparsers[action].add_argument("--output", required=True, metavar="DIR")

    for action in (panel, ingest, check, wages):
        _add_packed_inputs(subparsers[action], or_tables=action is panel)
    for action in (panel, store, ingest, check):
        subparsers[action].add_argument(
            "--id-header", default="JobId", help="header of the posting id"
        )
    for action in (panel, store):
        _add_panel_settings(subparsers[action])
    for action in (store, taxonomy, run):
        subparsers[action].add_argument("--tables", required=True, metavar="DIR")

    subparsers[panel].add_argument(
        "--debug", action="store_true", help="a short trial, with prefix test_"
    )
    subparsers[panel].add_argument(
        "--strict", action="store_true", help="fail on a missing skill archive"
    )
    subparsers[store].add_argument(
        "--load-no", type=int, required=True, help="recorded on each row"
    )
    subparsers[store].add_argument(
        "--replace", action="store_true", help="redo finished years too"
    )
    subparsers[store].add_argument("--years-per-step", type=int, default=1)
    subparsers[wages].add_argument(
        "--years", type=numbers, default=SURVEY_YEARS, help="default: 2010-2018"
    )
    subparsers[walk].add_argument(
        "--root", required=True, metavar="DIR", help="holds a folder per feed"
    )
    subparsers[taxonomy].add_argument(
        "--file", required=True, help="with Skill, NumCategories, Categories"
    )
    subparsers[run].add_argument("job", choices=JOBS, metavar="JOB")
    subparsers[stream].add_argument("job", choices=[job.__name__ for job in STREAMS])
    subparsers[stream].add_argument("--inbox", required=True, metavar="DIR")
    subparsers[stream].add_argument(
        "--every", help="such as '10 minutes'; default: catch up and stop"
    )
    subparsers[stream].add_argument("--max-files", type=int, help="per batch and table")
    subparsers[stream].add_argument("--survey-cache", metavar="DIR")
    return parser


def run_in_session(action: Callable[[SparkSession], object]) -> int:
    """Run an action in a SparkSession and return the exit status.

    Reuses the active session if there is one. Otherwise creates a session, then clears its scratch
    data and stops it on exit.
    """
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skillpanel").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session()
    try:
        action(spark)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    finally:
        if active_session is None:
            clear_scratch(spark)
            spark.stop()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job)}")
        return 0
    return run_in_session(lambda spark: args.action(spark, args))
