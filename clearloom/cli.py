"""Command-line interface: ``python -m clearloom <job> <input> [options]``.

Each job is a subcommand, and its keyword parameters are exposed as that subcommand's options.
"""

import argparse
import dataclasses
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from clearloom.clock import DAY, HOUR, MINUTE, SECOND
from clearloom.registry import discover_jobs
from clearloom.session import build_session
from clearloom.sources.files import EXPORT_OPTIONS, export

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp to a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse an integer number of seconds, minutes, hours or days, such as ``90s`` or ``2h``."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return int(text[:-1]) * _DURATION_UNITS[text[-1]]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clearloom", description="Run one of the platform's Spark jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = _get_help_text(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.partition("\n")[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _spark, input_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("input", metavar=input_param.name)
        for param in option_params:
            if param.name == "as_of" and {"store", "scheme"} <= {
                p.name for p in option_params
            }:
                # Publishing jobs timestamp triples with as_of, so defaulting to now would add triples on every rerun.
                subparser.add_argument("--as-of", type=instant, required=True)
            else:
                _add_option(subparser, param)
        subparser.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN[:desc]",
            help="sort the job's result",
        )
        subparser.add_argument(
            "--output",
            help="write the job's result under this folder instead of showing some of it",
        )
        subparser.add_argument(
            "--output-format", choices=list(EXPORT_OPTIONS), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clearloom").setLevel(logging.INFO)
    args = vars(build_parser().parse_args(argv))
    job = args["job"]
    result_df = job(
        build_session(f"clearloom {job.__name__}"),
        args["input"],
        **_select_kwargs(job, args),
    )
    if order_by := args["order_by"]:
        sort_columns = [column.removesuffix(":desc") for column in order_by]
        result_df = result_df.orderBy(
            sort_columns,
            ascending=[not column.endswith(":desc") for column in order_by],
        )
    if args["output"]:
        print(export(result_df, args["output"], args["output_format"]))
    else:
        result_df.show(truncate=60)


def _get_help_text(obj: Callable) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    type_ = param.annotation
    flag = f"--{param.name.replace('_', '-')}"
    if dataclasses.is_dataclass(type_):
        parser.epilog = _get_help_text(type_)
        for field_param in inspect.signature(type_).parameters.values():
            _add_option(parser, field_param)
    elif type_ is bool:
        parser.add_argument(flag, action="store_true", default=argparse.SUPPRESS)
    elif typing.get_origin(type_) is typing.Literal:
        parser.add_argument(
            flag, choices=typing.get_args(type_), default=argparse.SUPPRESS
        )
    elif param.name == "as_of":
        parser.add_argument(
            flag, type=instant, default=datetime.now(UTC), help="default: now"
        )
    elif type_ is datetime:
        parser.add_argument(flag, type=instant, required=True)
    else:
        type_, *_ = typing.get_args(type_) or (type_,)
        hint = None if param.default in (None, "") else f"default: {param.default}"
        parser.add_argument(
            flag,
            type=duration if type_ is timedelta else type_,
            default=argparse.SUPPRESS,
            help=hint,
        )


def _select_kwargs(func: Callable, args: dict[str, object]) -> dict[str, object]:
    """Select the parsed arguments accepted by a job or config dataclass."""
    kwargs = {}
    for name, param in inspect.signature(func).parameters.items():
        if dataclasses.is_dataclass(param.annotation):
            kwargs[name] = param.annotation(**_select_kwargs(param.annotation, args))
        elif name in args:
            kwargs[name] = args[name]
    return kwargs
