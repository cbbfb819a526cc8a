"""CLI: ``python -m tellerline JOB --source FOLDER [--target FOLDER] [options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tellerline.catalog import Job, discover_jobs
from tellerline.session import build_session

_HELP = {
    "source": "folder of exports and feeds, or the target of earlier jobs",
    "target": "folder for the tables that the job writes",
    "run_time": "the moment that the run is for, such as '2024-02-29 12:00'",
    "first_night": "the first day to catch up on, such as 2024-02-15",
    "last_night": "the last day to catch up on",
    "files_per_batch": "the most files in one micro-batch (default: all that have arrived)",
    "first_review": "the hour of the first review, such as '2024-02-15 00:00'",
    "feeds_end": "'no' if more requests are to come for the time so far (default: yes)",
    "poll_seconds": "keep running, and look for new files this often",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="tellerline", description="Run one of the bank's jobs."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output", help="new folder for the result, instead of printing it"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name, job, output = (options.pop(key) for key in ("name", "job", "output"))
    result = job(build_session(f"tellerline {name}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        param_type, *_ = typing.get_args(hints[name]) or (hints[name],)
        # Production runs must set their paths and run dates explicitly.
        required = name in ("source", "target") or param_type in (date, datetime)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_get_argument_converter(param_type),
            required=required,
            default=None if required else parameter.default,
            help=_HELP.get(name, "default: %(default)s"),
        )


def _get_argument_converter(param_type: type) -> Callable[[str], object]:
    if param_type is bool:
        return lambda text: bool(("no", "yes").index(text))
    return param_type.fromisoformat if param_type in (date, datetime) else param_type
