"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from glyphmeans.plans import (
    alternatives,
    analysis,
    evaluation,
    exploration,
    fitting,
    interpretation,
    loading,
    report,
)
from glyphmeans.session import build_session
from glyphmeans.streaming import ingest, learning, monitoring, upsert

_BATCH_MODULES = (
    analysis,
    report,
    loading,
    exploration,
    fitting,
    evaluation,
    interpretation,
    alternatives,
)
_STREAMING_MODULES = (monitoring, upsert, learning, ingest)
_JOB_MODULES = (*_BATCH_MODULES, *_STREAMING_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``spark`` first, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters), None) == "spark"
    }


def whole_numbers(text: str) -> list[int]:
    """Parse a list of integers such as ``0,8,7,1``, expanding inclusive ranges such as ``2..10``."""
    numbers = []
    for part in text.split(","):
        first, _, last = part.partition("..")
        numbers += range(int(first), int(last or first) + 1)
    return numbers


def class_sets(text: str) -> dict[str, list[int]]:
    """Parse named label lists such as ``two=0,1/four=0,8,7,1``."""
    pairs = (part.split("=") for part in text.split("/"))
    return {name: whole_numbers(labels) for name, labels in pairs}


# Options whose type can't be inferred from the default. Other options that default to None are paths.
_OPTION_TYPES = {
    "ks": whole_numbers,
    "labels": whole_numbers,
    "tasks": class_sets,
    "dims": int,
}

_OPTIONAL_ARG_HELP = {
    "output": "default: a new folder under spark.checkpoint.dir",
    "centres": "use the table of centres that a fit or an analysis saved",
    "test_file": "the test file, if the source is the train file",
    "dims": "default: the highest index",
    "labels": "default: any",
}


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, taking help text and defaults from job docstrings and signatures."""
    parser = argparse.ArgumentParser(
        prog="glyphmeans",
        description="Run one job on Spark, and print or save what it returns.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(source.name, help="the folder to read")
        for option in options:
            is_optional = option.default is None
            default_help = f"default: {_format_default(option.default)}"
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(
                    option.name, str if is_optional else type(option.default)
                ),
                default=option.default,
                help=(
                    _OPTIONAL_ARG_HELP.get(option.name) if is_optional else default_help
                ),
            )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    """Run one job and print or save its result."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job_name, master, save_path, show_rows = map(
        options.pop, ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("glyphmeans").setLevel(logging.INFO)
    try:
        result_df = discover_jobs(modules)[job_name](
            spark or build_session(master), **options
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{job_name}: {error}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows)


def _format_default(default: object) -> str:
    if hasattr(default, "items"):
        return "/".join(
            f"{name}={_format_default(labels)}" for name, labels in default.items()
        )
    return ",".join(map(str, default)) if isinstance(default, tuple) else str(default)
