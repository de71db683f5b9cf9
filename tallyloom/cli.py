"""Command-line interface: ``python -m tallyloom JOB --data-dir FOLDER``.

Each job is a function that takes a SparkSession and plain arguments. CLI options are derived from its signature.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom import plans, streaming
from tallyloom.session import build_session
from tallyloom.sources.files import write_parquet
from tallyloom.sources.workspace import cleanup_scratch

Job = Callable[..., DataFrame]

# Batch job names start with a domain prefix; streaming job names end in "_stream".
_JOB_PREFIXES = (
    "listings_",
    "price_",
    "music_",
    "promo_",
    "shop_",
    "factor_",
    "activity_",
    "ingest_",
    "export_",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: functions that match the naming convention, take ``spark`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                type_hints = function.__annotations__
                is_job_name = name.startswith(_JOB_PREFIXES) or name.endswith("_stream")
                if (
                    is_job_name
                    and "spark" in type_hints
                    and type_hints.get("return") == "DataFrame"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_args(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> argparse.Namespace:
    """Parse the command line into the selected ``job``, its ``arguments`` and the output options."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job, set=[], conf=[])
        _add_options(subparser, job)
    options = parser.parse_args(argv)
    try:
        options.arguments = _build_job_arguments(options)
    except ValueError as error:
        parser.error(str(error))
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and either write its result to Parquet or display it."""
    result_df = options.job(spark, **options.arguments)
    if options.result:
        write_parquet(result_df, options.result)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered``, which defaults to the result of :func:`discover_jobs`."""
    options = parse_args(argv, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(
        f"tallyloom {options.job.__name__}", conf=_parse_overrides(options.conf)
    )
    try:
        run(spark, options)
    finally:
        cleanup_scratch(spark)
        spark.stop()


def _parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    settings = []
    for parameter in _parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            settings += _setting_names(parameter.annotation, parameter.name)
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type={int: int, float: float, bool: json.loads}.get(
                parameter.annotation, str
            ),
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )
    if settings:
        parser.add_argument(
            "--set",
            action="append",
            metavar="NAME=VALUE",
            help=f"one of {', '.join(settings)}",
        )
    parser.add_argument(
        "--conf", action="append", metavar="NAME=VALUE", help="override a Spark setting"
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the returned table here instead of showing it",
    )


def _setting_names(config: object, path: str) -> list[str]:
    if not dataclasses.is_dataclass(config):
        return [path]
    nested = (
        _setting_names(field.default, f"{path}.{field.name}")
        for field in dataclasses.fields(config)
    )
    return [name for names in nested for name in names]


def _parse_overrides(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.partition("=")[::2] for assignment in assignments)


def _build_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    overrides = _parse_overrides(options.set)
    arguments = {}
    for parameter in _parameters(options.job):
        if dataclasses.is_dataclass(parameter.annotation):
            base_config = (
                None if parameter.default is parameter.empty else parameter.default
            )
            arguments[parameter.name] = _apply_overrides(
                parameter.annotation, base_config, parameter.name, overrides
            )
        else:
            arguments[parameter.name] = getattr(options, parameter.name)
    if overrides:
        raise ValueError(f"unknown settings: {', '.join(overrides)}")
    return arguments


def _apply_overrides(
    config_cls: type, base_config: object | None, path: str, overrides: dict[str, str]
) -> object:
    """Build a config from ``base_config`` or class defaults, popping and applying the ``overrides`` under ``path``."""
    values = {}
    for field in dataclasses.fields(config_cls):
        name = f"{path}.{field.name}"
        value = getattr(base_config, field.name, field.default)
        if dataclasses.is_dataclass(value):
            values[field.name] = _apply_overrides(type(value), value, name, overrides)
        elif name in overrides:
            values[field.name] = _parse_value(field.type, overrides.pop(name))
        elif value is not dataclasses.MISSING:
            values[field.name] = value
        elif field.default_factory is dataclasses.MISSING:
            raise ValueError(f"--set {name}=VALUE is required")
    return config_cls(**values)


def _parse_value(annotation: str, text: str) -> Any:
    if annotation == "datetime":
        return datetime.fromisoformat(text)
    return text if annotation.startswith("str") else json.loads(text)
