"""Command-line interface for running a job by name and showing or saving its result."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

import coursemill
from coursemill import plans, streaming
from coursemill.session import build_session

JOB_PACKAGES = (plans, streaming)
NON_OPTION_PARAMS = ("spark", "data_dir", "transport")


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return a module's jobs by name.

    A job is a public function that requires only ``(spark, data_dir)`` and returns a DataFrame.
    """
    return {name: f for name, f in vars(module).items() if _is_job(f, module.__name__)}


def find_jobs() -> dict[str, Callable]:
    """Discover the jobs in all modules under ``JOB_PACKAGES``."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _is_job(function: object, module_name: str) -> bool:
    if not inspect.isfunction(function) or function.__module__ != module_name:
        return False
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_arg_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    accepted_types = get_args(parameter.annotation) or (parameter.annotation,)
    for date_type in (date, datetime):
        if date_type in accepted_types:
            return date_type.fromisoformat
    return str if accepted_types in ((str,), (str, type(None))) else json.loads


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursemill", description=coursemill.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in NON_OPTION_PARAMS:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=_get_arg_converter(parameter),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, exposing its optional parameters as CLI options."""
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("coursemill").setLevel(logging.INFO)
    result = job(build_session(options.pop("master")), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
