"""Command-line interface. Each query or job is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from civiclake.catalog import JOBS, MAINTENANCE_COMMANDS, Job
from civiclake.runs import recorded_run
from civiclake.session import build_session
from civiclake.sinks.jdbc import read_properties, write_to_database
from civiclake.sinks.tables import Warehouse

_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO-TIME"},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str] | None: {"nargs": "*"},
}
_COMMANDS = JOBS | MAINTENANCE_COMMANDS


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser, deriving default dates and times from ``now``."""
    yesterday = now.date() - timedelta(days=1)
    time_defaults = {
        "run_time": now,
        "run_date": now.date(),
        "first_day": yesterday,
        "last_day": yesterday,
    }
    parser = argparse.ArgumentParser(
        prog="civiclake", description="Run a query or job on landed tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        if "source_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--source", required=True, help="the folder of the landed tables"
            )
        subparser.add_argument(
            "--output", required=_writes_tables(job), help="the folder to write to"
        )
        if name in JOBS:
            subparser.add_argument(
                "--to-database",
                nargs=2,
                metavar=("JDBC-URL", "TABLE"),
                help="also load the result there",
            )
            subparser.add_argument(
                "--properties",
                help="a JSON file of that database's connection properties",
            )
        for option in _get_job_options(job):
            default = time_defaults.get(option.name, option.default)
            optional_kwargs = {"default": default, "help": f"default: {default}"}
            kwargs = {"required": True} if default is option.empty else optional_kwargs
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
                **kwargs,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run and record the selected job. Query results are published under the job name, or shown if no output is set."""
    job = _COMMANDS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    source_args = [args.source] if "source" in args else []
    jdbc_target = getattr(args, "to_database", None)

    def handle_result(result_df: DataFrame) -> None:
        if jdbc_target:
            write_to_database(
                result_df, *jdbc_target, properties=read_properties(args.properties)
            )
        elif args.output is None:
            result_df.show(truncate=60)

    if _writes_tables(job):
        formatted_options = " ".join(
            f"{name}={value}" for name, value in options.items()
        )
        with recorded_run(Warehouse(spark, args.output), args.job, formatted_options):
            handle_result(job(spark, *source_args, args.output, **options))
    elif args.output is None:
        handle_result(job(spark, *source_args, **options))
    else:
        handle_result(
            Warehouse(spark, args.output).publish(
                args.job, job(spark, *source_args, **options)
            )
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser(datetime.now(UTC)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    with build_session(f"civiclake {args.job}") as spark:
        run(spark, args)


def _writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]
