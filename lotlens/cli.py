"""Command-line interface: ``lotlens JOB SOURCE [--output FOLDER] [job options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lotlens.plans import (
    catalog,
    classifiers,
    colors,
    dashboard,
    imaging,
    ingestion,
    networks,
    quality,
    recognition,
    scores,
    warehouse,
)
from lotlens.session import build_session
from lotlens.sources.output import Output
from lotlens.streaming import jobs as streams

_MODULES = (
    ingestion,
    quality,
    warehouse,
    dashboard,
    catalog,
    imaging,
    colors,
    classifiers,
    networks,
    recognition,
    scores,
    streams,
)
# argparse settings for a job's keyword-only parameters, by annotation. Other types can only be passed from Python.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    Sequence[int]: {"type": int, "nargs": "+"},
    float: {"type": float},
    float | None: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
}


def find_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, source)``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="lotlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of input tables or raw files")
        subparser.add_argument(
            "--output",
            help="the folder to store the job's tables, or else its result, in",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and (
                kwargs := _OPTION_TYPES.get(parameter.annotation)
            ):
                option = "--" + parameter.name.replace("_", "-")
                if parameter.default is parameter.empty:
                    subparser.add_argument(option, required=True, **kwargs)
                else:
                    subparser.add_argument(
                        option,
                        default=parameter.default,
                        help="default: %(default)s",
                        **kwargs,
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job, source, output, rows_to_show = (
        options.pop(name) for name in ("job", "source", "output", "show")
    )
    spark = build_session()
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output, **options)
    elif output:
        result = Output(spark, output).table(
            job.__name__, job(spark, source, **options)
        )
    else:
        result = job(spark, source, **options)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
