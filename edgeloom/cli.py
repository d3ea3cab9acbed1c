"""Command-line interface with one subcommand per job and one option per job argument."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from edgeloom.jobs import JOBS, run_job
from edgeloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    result = run_job(build_session(f"edgeloom {job_name}"), job_name, **args)
    if result is None:
        print("Stopped before the end. Run the job again to go on.")
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs."""
    parser = argparse.ArgumentParser(
        "edgeloom", description="Graph analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        type_args = typing.get_args(hints[name]) or (hints[name],)
        is_choice = typing.get_origin(hints[name]) is typing.Literal
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=str if is_choice else type_args[0],
            choices=type_args if is_choice else None,
            required=required,
            default=None if required else parameter.default,
            help="a path" if required else "default: %(default)s",
        )
