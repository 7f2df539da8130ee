"""Command-line interface: `python -m farelake JOB DATA_DIR [options]`.

Each public function in the job modules becomes a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from farelake.plans import (
    collection,
    cycle,
    estimates,
    exchange,
    ingest,
    insights,
    loading_steps,
    maintenance,
    planning,
    planning_steps,
    predictions,
    refresh,
    report_steps,
    reports,
    resumable,
    runs,
    streams,
    transfer,
)
from farelake.session import build_session

_JOB_MODULES = [
    planning,
    runs,
    collection,
    exchange,
    ingest,
    resumable,
    cycle,
    transfer,
    reports,
    insights,
    maintenance,
    refresh,
    estimates,
    predictions,
    streams,
    planning_steps,
    loading_steps,
    report_steps,
]

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[ModuleType]) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(_JOB_MODULES)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    nargs = None
    if get_origin(arg_type) is tuple:
        arg_type, *remaining_types = get_args(arg_type)
        nargs = "+" if remaining_types == [...] else len(remaining_types) + 1
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=arg_type.fromisoformat if arg_type in (date, datetime) else arg_type,
        nargs=nargs,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="farelake", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that the job reads")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--result", help="new Parquet folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    result_df = jobs[job_name](build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
