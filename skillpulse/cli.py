"""Command-line interface: `python -m skillpulse <job> [options]`. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from skillpulse.jobs import find_jobs
from skillpulse.runtime.session import build_session

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Required on the CLI: with a default, a scheduled command that omits them would silently rerun the same day forever.
_RUN_TIME_PARAMS = ("run_time", "run_times", "run_day", "run_days")
_HELP = {
    "data_dir": "folders with the input tables; the first that has a table supplies it",
    "warehouse_dir": "folder of the tables that jobs write; default: a new one under spark.checkpoint.dir",
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skillpulse", description="Run a job and show or save its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=_escape_help_text(description.splitlines()[0]),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="save the result to this new folder instead of showing its start",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "csv", "json"],
            help="of --output",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    output_format = options.pop("format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skillpulse").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output:
        result.write.format(output_format).option("header", True).save(output)
    else:
        result.show(truncate=120)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter. Parameters of unsupported types are skipped and keep their default."""
    if parameter.name in _RUN_TIME_PARAMS:
        parameter = parameter.replace(default=parameter.empty)
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    kwargs = {
        "default": argparse.SUPPRESS,
        "required": parameter.default is parameter.empty,
        "help": _HELP.get(parameter.name, _describe_default(parameter)),
    }
    if parameter.name == "data_dir":
        param_type = tuple[str, ...]
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is tuple:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "*"
    if param_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif param_type in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[param_type], **kwargs)


def _describe_default(parameter: inspect.Parameter) -> str | None:
    default = parameter.default
    if default is parameter.empty or default is None:
        return None
    return _escape_help_text(
        f"default: {' '.join(map(str, default)) if isinstance(default, tuple) else default}"
    )


def _escape_help_text(help_text: str) -> str:
    return help_text.replace("%", "%%")
