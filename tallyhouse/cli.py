"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyhouse.analysis import jobs as analysis
from tallyhouse.dashboards import jobs as dashboards
from tallyhouse.events import jobs as events
from tallyhouse.learning import jobs as learning
from tallyhouse.models import jobs as models
from tallyhouse.models.selection import Selection
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.session import build_session
from tallyhouse.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    plans, models, quality, dashboards, events, streaming, analysis, learning
)

EXIT_CHECKS_FAILED = 3

# Maps each check result column to the SQL predicate that matches failing rows.
_FAILURE_CONDITIONS = {
    "passed": "NOT passed",
    "is_balanced": "NOT is_balanced",
    "is_present": "NOT is_present",
    "is_valid": "NOT is_valid",
    "layer_status": "layer_status = 'failed'",
}
_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_FILTER_PREFIX = "only_"


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run a job and return the exit code: ``EXIT_CHECKS_FAILED`` if a check fails, otherwise 0."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    filters = {
        name: options.pop(name)
        for name in list(options)
        if name.startswith(_FILTER_PREFIX)
    }
    if filter_args := {
        name.removeprefix(_FILTER_PREFIX): value
        for name, value in filters.items()
        if value
    }:
        options["only"] = Selection(**filter_args)

    result = job(build_session(f"tallyhouse {job.__name__}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    failure_conditions = (
        expr for column, expr in _FAILURE_CONDITIONS.items() if column in result.columns
    )
    return (
        0
        if all(result.where(expr).isEmpty() for expr in failure_conditions)
        else EXIT_CHECKS_FAILED
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise, print this many rows"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    (param_type,) = set(get_args(parameter.annotation)) - {NoneType} or {
        parameter.annotation
    }
    type_parser = _TYPE_PARSERS.get(param_type, param_type)
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, type=type_parser)
    elif param_type is Selection:
        _add_filters(parser)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, type=type_parser, required=True)
    else:
        default = parameter.default
        parser.add_argument(
            option, type=type_parser, default=default, help=f"default: {default}"
        )


def _add_filters(parser: argparse.ArgumentParser) -> None:
    for field in fields(Selection):
        is_list = get_origin(field.type) is tuple
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            dest=_FILTER_PREFIX + field.name,
            type=(
                (lambda text: tuple(text.split(","))) if is_list else date.fromisoformat
            ),
            metavar="A,B" if is_list else "DAY",
        )
