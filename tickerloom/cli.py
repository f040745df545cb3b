"""Run a job from the command line. Options are generated from the job's keyword arguments and settings fields."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tickerloom import plans, streaming
from tickerloom.session import get_cluster_session
from tickerloom.sources.csv_folders import write_csv_table
from tickerloom.sources.parquet import create_overwrite_writer
from tickerloom.sources.tables import SchemaError

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def find_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    """Find the modules' public functions that take ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None,
    *,
    jobs: dict[str, Job] | None = None,
    program: str = "tickerloom",
    purpose: str = "Daily stock-market research on Spark.",
) -> None:
    """Run the selected job and write or show its result."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs, program, purpose)
    args = parser.parse_args(argv)
    try:
        job_kwargs = {
            option.name: _resolve_option_value(option, args)
            for option in _get_job_options(jobs[args.job])
        }
    except ValueError as error:
        parser.error(str(error))
    try:
        result_df = jobs[args.job](
            get_cluster_session(f"{program} {args.job}"), args.data_dir, **job_kwargs
        )
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if args.to_parquet:
        create_overwrite_writer(result_df).parquet(args.to_parquet)
    elif args.to_csv:
        write_csv_table(result_df, args.to_csv)
    else:
        result_df.show()


def _build_parser(
    jobs: dict[str, Job], program: str, purpose: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        output_group = job_parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-parquet",
            metavar="FOLDER",
            help="replace this folder with the result as Parquet",
        )
        output_group.add_argument(
            "--to-csv",
            metavar="FOLDER",
            help="replace this folder with the result as CSV",
        )
        for option in _get_job_options(job):
            if is_dataclass(option.default):
                group = job_parser.add_argument_group(
                    option.name, inspect.getdoc(option.default)
                )
                for field in fields(option.default):
                    _add_option(
                        group.add_argument,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_option(
                    job_parser.add_argument,
                    option.name,
                    option.annotation,
                    option.default,
                )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    add_argument: Callable, name: str, option_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if option_type is bool:
        add_argument(flag, action=argparse.BooleanOptionalAction, **common_kwargs)
        return
    value_type = (
        get_args(option_type)[0]
        if get_origin(option_type) in (tuple, UnionType)
        else option_type
    )
    nargs = "*" if get_origin(option_type) is tuple else None
    add_argument(
        flag, type=_PARSERS.get(value_type, value_type), nargs=nargs, **common_kwargs
    )


def _resolve_option_value(
    option: inspect.Parameter, args: argparse.Namespace
) -> object:
    def get_arg(name: str) -> object:
        value = getattr(args, name)
        return tuple(value) if isinstance(value, list) else value

    if is_dataclass(option.default):
        return replace(
            option.default,
            **{field.name: get_arg(field.name) for field in fields(option.default)},
        )
    return get_arg(option.name)
