"""Run a job from the command line: ``python -m terrapanel JOB --input DIR [--output DIR]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import warnings
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from terrapanel import plans, streaming
from terrapanel.errors import DataWarning, JobError
from terrapanel.session import build_session
from terrapanel.sources.folders import prepare_output_folder

EXIT_FAILED = 1
EXIT_DATA_WARNINGS = 3

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date | None: date.fromisoformat,
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the modules that take ``(spark, input_dir, ...)``, keyed by name."""
    jobs_by_name = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "input_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    package_modules = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            importlib.import_module(module.name)
            for modules in package_modules
            for module in modules
        )
    )


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific optional parameters that can be set from a single command-line value."""
    parameters = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "output_dir"
    )
    return [
        param
        for param in parameters
        if param.default is not param.empty and param.annotation in _OPTION_TYPES
    ]


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="terrapanel", description="Run one job on a folder of input tables."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("--input", required=True, help="folder to read from")
        command.add_argument(
            "--output",
            help="folder for the outputs (default: a new one in spark.checkpoint.dir)",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        command.add_argument(
            "--strict",
            action="store_true",
            help="exit with 3 on a failed gate or a skipped input",
        )
        for param in _get_cli_parameters(job):
            flag = f"--{param.name.replace('_', '-')}"
            help_text = param.default and "(default: %(default)s)"
            command.add_argument(
                flag,
                type=_OPTION_TYPES[param.annotation],
                default=param.default,
                help=help_text,
            )
    return parser


def _run_job(args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output_dir`` and ``--output`` is set, write its result to ``results``."""
    spark = build_session(args.master)
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(args.job)
    }
    if "output_dir" in inspect.signature(args.job).parameters:
        return args.job(spark, args.input, args.output, **job_kwargs)
    result_df = args.job(spark, args.input, **job_kwargs)
    if args.output:
        return (
            prepare_output_folder(spark, args.output) / "results" / args.job.__name__
        ).write_table(result_df)
    return result_df


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job, print its first result rows and any warnings, and return the exit status."""
    args = _build_parser(offered or jobs()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("terrapanel").setLevel(logging.INFO)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always", DataWarning)
        try:
            _run_job(args).show(args.show)
        except JobError as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return EXIT_FAILED
    for warning in caught:
        print(f"{warning.category.__name__}: {warning.message}", file=sys.stderr)
    has_data_warnings = any(
        issubclass(warning.category, DataWarning) for warning in caught
    )
    return EXIT_DATA_WARNINGS if args.strict and has_data_warnings else 0
