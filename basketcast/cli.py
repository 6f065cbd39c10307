"""Command-line interface with one subcommand per job in `basketcast.plans`. Job parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from basketcast.plans import (
    baskets,
    embeddings,
    evaluation,
    features_a,
    features_b,
    ingest,
    models_a,
    models_b,
    reports,
    streams,
    validation,
)
from basketcast.session import build_session
from basketcast.sources.scratch import short_lived_scratch
from basketcast.sources.workspace import Workspace

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    validation,
    features_a,
    features_b,
    embeddings,
    models_a,
    models_b,
    baskets,
    evaluation,
    reports,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return jobs by name. A job is a public function defined in `modules` that takes a `spark` parameter."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketcast", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        if not _writes_output(job):
            subparser.add_argument(
                "--output-dir", help=f"store the result there, as the table {name}"
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def run(
    spark: SparkSession, job: str, modules: Sequence[ModuleType] = _MODULES, **options
) -> DataFrame:
    """Run a job by name. If it does not write its own output, save the result to `output_dir` when provided."""
    job_fn = discover_jobs(modules)[job]
    if _writes_output(job_fn):
        return job_fn(spark, **options)
    output_dir = options.pop("output_dir", None)
    if not output_dir:
        return job_fn(spark, **options)
    with short_lived_scratch():
        return Workspace(spark, output_dir).save(job, job_fn(spark, **options))


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketcast").setLevel(logging.INFO)
    spark = build_session(f"basketcast {options['job']}", dict(options.pop("conf")))
    run(spark, modules=modules, **options).show()


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _writes_output(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty or parameter.name == "output_dir":
        parser.add_argument(flag, type=arg_type, required=True)
    elif parameter.name == "rounds":
        parser.add_argument(
            flag, type=arg_type, help="default: the model's full boosting schedule"
        )
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
