"""Command-line interface: ``reelfit JOB --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from reelfit.plans import (
    deployment,
    evaluation,
    fitting,
    ingest,
    learning,
    profiles,
    promotion,
    quality,
    recommendations,
    splitting,
    study,
    tuning,
)
from reelfit.runtime.session import build_session
from reelfit.sources.store import Store
from reelfit.streaming import monitoring, serving, tables

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    study,
    ingest,
    quality,
    splitting,
    profiles,
    fitting,
    tuning,
    evaluation,
    learning,
    recommendations,
    deployment,
    promotion,
    tables,
    monitoring,
    serving,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find public functions in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` or ``name.field=value`` into kwargs. Values are JSON or plain text."""
    defaults = _get_option_defaults(job)
    options: dict[str, Any] = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, *field_path = key.split(".")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {list(defaults)}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = _replace_nested_field(
            options.get(name, defaults[name]), field_path, value
        )
    return options


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the rating jobs."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (AttributeError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelfit").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, args.output, **options)
    else:
        result = job(spark, args.data, **options)
        if args.output:
            result = Store(spark, args.output).write(args.job, result)
    result.show(args.show, truncate=80)


def _replace_nested_field(option: Any, field_path: Sequence[str], value: Any) -> Any:
    if not field_path:
        return value
    field_value = _replace_nested_field(
        getattr(option, field_path[0]), field_path[1:], value
    )
    return dataclasses.replace(option, **{field_path[0]: field_value})


def _get_option_defaults(job: Job) -> dict[str, Any]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param.default for param in parameters if param.name != "output_dir"
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelfit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the inputs"
        )
        subparser.add_argument("--output", help="folder to publish the results in")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"an option of the job: {', '.join(_get_option_defaults(job)) or 'it has none'}",
        )
    return parser
