"""Command-line interface with one subcommand per job and the job's parameters exposed as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import discover_jobs
from lendlake.plans.quality import CheckFailed
from lendlake.session import build_session
from lendlake.sources.jdbc import Database
from lendlake.sources.tables import register_views

# argparse settings by type annotation. Optional parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
    "Database | None": {"type": Database.from_file, "metavar": "SETTINGS_FILE"},
}


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query over the six tables."""
    register_views(spark, data_dir)
    return spark.sql(statement)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: Any
) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif annotation in _ARGPARSE_KWARGS_BY_TYPE:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE[annotation],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus one for ad hoc SQL."""
    parser = argparse.ArgumentParser(
        prog="lendlake", description="Run a job over a lending library's tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**discover_jobs(), "sql": sql}.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="a folder of <table>.parquet, or another job's output folder",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        elif parameter.name in args:
            job_kwargs[parameter.name] = getattr(args, parameter.name)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if a required check fails and 2 for invalid arguments."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = _build_job_kwargs(args)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    try:
        result_df = args.job(build_session(), args.data_dir, **job_kwargs)
    except CheckFailed as exc:
        exc.findings.show(args.show, truncate=60)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)
    return 0
