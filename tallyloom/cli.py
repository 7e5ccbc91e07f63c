"""Command-line interface: `python -m tallyloom list` and `python -m tallyloom run JOB`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from tallyloom.config import load_config
from tallyloom.jobs import JOB_PACKAGES, Job, find_jobs
from tallyloom.session import build_session
from tallyloom.sinks import write_result
from tallyloom.sources import Inputs
from tallyloom.streaming import StreamSettings


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    job = find_jobs().get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job}; `list` names them all")
    try:
        inputs, settings = _resolve_io_config(args)
        options = _parse_job_options(job, args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    parameters = inspect.signature(job).parameters
    if "settings" in parameters:
        result = job(spark, inputs, settings, **options)
    elif "output_dir" in parameters:
        result = job(spark, inputs, settings.output_dir, **options)
    else:
        result = job(spark, inputs, **options)
        if settings.output_dir:
            result = write_result(result, f"{settings.output_dir}/{args.job}")
    result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Order-stream analytics for a retailer, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--config", metavar="FILE", help="TOML settings; the flags below override them"
    )
    run_parser.add_argument(
        "--inputs",
        metavar="DIR",
        help="folder with one <table>.parquet per input table",
    )
    run_parser.add_argument(
        "--output-dir", metavar="DIR", help="where the job's tables go"
    )
    run_parser.add_argument(
        "--checkpoint-dir",
        metavar="DIR",
        help="where a stream keeps what it needs to resume",
    )
    run_parser.add_argument(
        "--interval-seconds",
        type=float,
        metavar="N",
        help="keep a stream running at this pace",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _list_jobs() -> None:
    for package in JOB_PACKAGES:
        print(f"{package}:")
        for name, job in sorted(find_jobs(package).items()):
            options = "".join(
                f" [{option}={json.dumps(value)}]"
                for option, value in _get_default_options(job).items()
            )
            print(f"  {name}{options}\n      {inspect.getdoc(job).splitlines()[0]}")


def _resolve_io_config(args: argparse.Namespace) -> tuple[Inputs, StreamSettings]:
    if not (args.config or args.inputs):
        raise ValueError("say where the inputs are, with --inputs or --config")
    inputs, settings = (
        load_config(args.config) if args.config else (Inputs(), StreamSettings())
    )
    flags = {
        name: getattr(args, name)
        for name in ("output_dir", "checkpoint_dir", "interval_seconds")
    }
    overrides = {name: value for name, value in flags.items() if value is not None}
    return replace(inputs, folder=args.inputs or inputs.folder), replace(
        settings, **overrides
    )


def _parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in _get_default_options(job):
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(_get_default_options(job)) or 'none'}"
            )
        try:
            options[name] = json.loads(value)
        except json.JSONDecodeError as error:
            raise ValueError(f"the value of {name} is not JSON: {value!r}") from error
    return options


def _get_default_options(job: Job) -> dict[str, Any]:
    return job.__kwdefaults__ or {}
