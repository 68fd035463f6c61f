"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence

from tabulark import filesystem
from tabulark.jobs import Job, discover_jobs
from tabulark.session import build_session
from tabulark.sources.datasets import DatasetLocations
from tabulark.sources.tables import write_table


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command, using the built-in jobs unless ``jobs`` is provided."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, jobs))
        for name, job in jobs.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    defaults = job.__kwdefaults__ or {}
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in defaults.items():
            display_value = (
                dataclasses.asdict(default)
                if dataclasses.is_dataclass(default)
                else default
            )
            print(
                "  --output FOLDER"
                if name == "output"
                else f"  --set {name}={display_value!r}"
            )
        return

    if unknown_options := dict(args.set).keys() - defaults.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    options = {
        name: _parse_option_value(text, defaults[name]) for name, text in args.set
    }
    if "output" in defaults:
        options.setdefault("output", args.output)
    _run_job(job, args, options)


def _run_job(job: Job, args: argparse.Namespace, options: dict[str, object]) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabulark").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result_df = job(spark, DatasetLocations(args.folder, **dict(args.input)), **options)
    if args.output is None:
        result_df.show(args.rows)
        return
    output_path = filesystem.join(args.output, "result")
    write_table(result_df, output_path)
    print(output_path)


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabulark", description="Run Spark jobs on tabular data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its options"
    )
    run_parser = subparsers.add_parser(
        "run", help="run a job and show or store its result"
    )
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "folder", nargs="?", metavar="INPUT", help="the folder of the data sets"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="store the result and side tables here"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if nothing is stored"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--input", help="a data set's own file, folder or pattern", **key_value_kwargs
    )
    run_parser.add_argument("--set", help="an option of the job", **key_value_kwargs)
    run_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_option_value(text: str, default: object) -> object:
    """Parse an option as a Python literal, unless its default is a string or parsing fails.

    A dataclass option, such as a file dialect, takes a dict of field overrides.
    """
    if isinstance(default, str):
        return text
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text
    return (
        dataclasses.replace(default, **value)
        if dataclasses.is_dataclass(default)
        else value
    )
