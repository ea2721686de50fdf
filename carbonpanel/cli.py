"""Command-line interface: ``python -m carbonpanel <job> <data_dir> [options]``.

A job is a function whose first parameters are ``spark`` and a directory, usually ``data_dir``. Its optional
parameters become CLI options and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from carbonpanel.session import build_session

JOB_PACKAGES = ("plans", "audits", "reports", "models", "streaming")
FOLDERS = {
    "data_dir": "the folder of input tables",
    "raw_dir": "the folder into which CSV files are delivered, with a folder for each source",
    "warehouse_dir": "the output folder of an earlier run that stored the tables",
    "indicator_root": "the archive of indicator data sets",
    "emission_root": "the archive of emission data sets",
    "path": "the folder to write",
}


def find_jobs(
    dir_params: Collection[str] = ("data_dir",)
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose first two parameters are ``spark`` and one of ``dir_params``, keyed by name."""
    jobs = {}
    signature_prefixes = [["spark", dir_param] for dir_param in dir_params]
    for package in (import_module(f"carbonpanel.{name}") for name in JOB_PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_job = (
                    list(inspect.signature(function).parameters)[:2]
                    in signature_prefixes
                )
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="carbonpanel", description="Run a job on inputs or stored tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs(FOLDERS)).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, help=FOLDERS[parameter.name])
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_argparse_kwargs(parameter.annotation),
                )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="store the result in this new folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carbonpanel").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _argparse_kwargs(annotation: object) -> dict:
    candidate_types = (annotation, *get_args(annotation))
    for arg_type in candidate_types:
        if get_origin(arg_type) is Sequence:
            return {"nargs": "+", "type": get_args(arg_type)[0]}
    if bool in candidate_types:
        return {"action": "store_true"}
    if datetime in candidate_types:
        return {"type": datetime.fromisoformat}
    return {
        "type": next(
            arg_type for arg_type in candidate_types if arg_type in (int, float, str)
        )
    }
