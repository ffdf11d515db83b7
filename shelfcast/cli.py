"""CLI for running jobs: `python -m shelfcast JOB DATA_DIR [options]`. Job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from shelfcast.plans import (
    comparison,
    demand,
    exploration,
    inventory,
    phases,
    report,
    sales,
    serving,
    store,
    streams,
    training,
)
from shelfcast.runtime import build_session

JOB_MODULES = (
    demand,
    exploration,
    training,
    serving,
    phases,
    comparison,
    report,
    store,
    sales,
    inventory,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the job's result as Parquet to this new folder",
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="result rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. Exceptions propagate so that the process exits with a non-zero status."""
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, rows_to_show = (
        options.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if rows_to_show:
        result.show(rows_to_show)


def _argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(parameter.annotation) is Sequence:
        return {**options, "nargs": "+", "type": get_args(parameter.annotation)[0]}
    if get_origin(parameter.annotation) is UnionType:
        arg_type = get_args(parameter.annotation)[0]
        help_text = "default: %(default)s; empty text unsets it"
        return {
            **options,
            "type": lambda text: arg_type(text) if text else None,
            "help": help_text,
        }
    return {**options, "type": parameter.annotation}
