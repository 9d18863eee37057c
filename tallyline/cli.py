"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyline import plans, streaming
from tallyline.session import build_session
from tallyline.sources.tables import Location
from tallyline.streaming.runner import Pace

_JOB_PACKAGES = (plans, streaming)

# Maps each parameter type to its value parser and help text.
_ARGUMENT_PARSERS = {
    str: (str, "text"),
    int: (int, "number"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO time in UTC"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "seconds"),
    Sequence[str]: (lambda text: text.split(","), "comma-separated list"),
    Sequence[float]: (
        lambda text: list(map(float, text.split(","))),
        "comma-separated numbers",
    ),
    Location: (
        lambda text: (
            Location(**json.loads(text)) if text.startswith("{") else Location(text)
        ),
        'path or {"format", "path", "options"}',
    ),
    Pace: (lambda text: Pace(**json.loads(text)), '{"every", "files_per_batch"}'),
}


def discover_jobs(
    packages: Sequence[ModuleType] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``packages`` that take a Spark session and a directory, keyed by name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                first_params = list(inspect.signature(function).parameters)[:2]
                is_job = first_params in (
                    ["spark", "data_dir"],
                    ["spark", "metrics_dir"],
                    ["spark", "logs_dir"],
                )
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else (parameter.annotation,)
    )
    parsers = [
        _ARGUMENT_PARSERS[param_type]
        for param_type in types
        if param_type is not NoneType
    ]

    def option(text: str):
        if text == "none" and NoneType in types:
            return None
        for parse, _ in parsers[:-1]:
            with suppress(ValueError):
                return parse(text)
        return parsers[-1][0](text)

    is_required = parameter.default is parameter.empty
    help_text = " or ".join(format_hint for _, format_hint in parsers)
    if not is_required and parameter.default is not None:
        help_text += f" (default: {parameter.default})"
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=option,
        required=is_required,
        default=argparse.SUPPRESS,
        help=help_text,
    )


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _JOB_PACKAGES
) -> None:
    """Run the selected job and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs(packages).items()):
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="a new Parquet folder for the result; without it, its first rows are shown",
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
