"""Command-line interface: ``python -m payeelink JOB DATA [--output ...] [--config ...]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from payeelink import plans, streaming
from payeelink.cluster import build_session
from payeelink.operators.statements import PREVIEW_ROWS
from payeelink.sources.tables import open_tables

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_OPTIONS = ("output", "config", "every")


def jobs() -> Jobs:
    """Return all batch and streaming jobs, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs exported in each module's ``__all__``, keyed by name."""
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _build_parser(registry: Jobs, program: str) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one job and show the first rows of its result.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=registry, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data", metavar="DATA", help="a folder of tables, or catalog:<schema>"
    )
    parser.add_argument(
        "--output", help="where the job keeps the tables that it writes"
    )
    parser.add_argument(
        "--config", help="a JSON file with settings that replace the defaults"
    )
    parser.add_argument(
        "--every", help="keep a streaming job running at this pace, as '1 minute'"
    )
    parser.add_argument(
        "--save-result", metavar="PLACE", help="store the whole result there"
    )
    shared_kwargs = dict(action="append", dest="further", default=[])
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_value,
        help="another argument of the job",
        **shared_kwargs,
    )
    parser.add_argument(
        "--hook",
        metavar="NAME=MODULE:OBJECT",
        type=_hook,
        help="an argument to import",
        **shared_kwargs,
    )
    return parser


def _value(assignment: str) -> tuple[str, Any]:
    name, raw_value = assignment.split("=", 1)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _hook(assignment: str) -> tuple[str, Any]:
    name, path = assignment.split("=", 1)
    return name, pkgutil.resolve_name(path)


def main(
    argv: Sequence[str] | None = None,
    registry: Jobs | None = None,
    program: str = "payeelink",
) -> None:
    """Parse the arguments and run the selected job from ``registry`` (default: all ``jobs``)."""
    registry = registry or jobs()
    parser = _build_parser(registry, program)
    args = parser.parse_args(argv)
    job = registry[args.job]
    job_params = inspect.signature(job).parameters
    options = {name: value for name in _JOB_OPTIONS if (value := vars(args)[name])}
    options.update(args.further)
    if unsupported := sorted(options.keys() - job_params.keys()):
        prefix = "--" if unsupported[0] in _JOB_OPTIONS else "argument "
        parser.error(f"{args.job} takes no {prefix}{unsupported[0]}")
    if args.config:
        options["config"] = job_params["config"].default.updated_from_file(args.config)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("payeelink").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(spark, args.data, **options)
    if args.save_result:
        result_df = open_tables(spark, args.save_result).write(args.job, result_df)
    result_df.show(PREVIEW_ROWS, truncate=40)
