"""Run a built-in job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

import yaml
from pyspark.sql import DataFrame

from ringfence.plans import (
    answering,
    audits,
    indexing,
    learning,
    loading,
    quality,
    requests,
    search,
    streams,
)
from ringfence.session import session_builder
from ringfence.settings import Settings

_JOB_MODULES = (
    loading,
    indexing,
    requests,
    search,
    answering,
    audits,
    quality,
    learning,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    param_types = {
        name: param.annotation
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    options = _parse_job_options(args, param_types)
    unknown_options = set(options) - set(param_types)
    if unknown_options:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown_options))}")
    result = job(session_builder(args.job).getOrCreate(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringfence", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names, metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--warehouse",
        help="the folder in which tables and indexes are kept between runs",
    )
    run.add_argument(
        "--settings",
        help="a YAML or JSON file of names, column roles, models, k and templates",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without one, its first rows are shown",
    )
    return parser


def _parse_job_options(
    args: argparse.Namespace, param_types: dict[str, str]
) -> dict[str, Any]:
    paths = {"warehouse": args.warehouse, "settings": args.settings}
    raw = dict(pair.partition("=")[::2] for pair in args.set) | {
        name: path for name, path in paths.items() if path
    }
    return {
        name: _parse_option_value(value, param_types.get(name))
        for name, value in raw.items()
    }


def _parse_option_value(value: str, annotation: str | None) -> Any:
    """Load ``Settings`` from a file, keep strings verbatim (preserving labels like 007), and parse the rest as YAML."""
    if annotation == "Settings":
        return Settings.from_dict(
            yaml.safe_load(Path(value).read_text(encoding="utf-8"))
        )
    return value if annotation in ("str", "str | None") else yaml.safe_load(value)
