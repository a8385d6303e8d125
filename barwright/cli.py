"""Command-line interface. Each job, stream and query is a subcommand with arguments derived from its signature."""

import argparse
import dataclasses
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from barwright.jobs import features, scoring, storage, training, updates
from barwright.plans import (
    dashboard,
    datasets,
    indicators,
    predictions,
    profiles,
    streams,
)
from barwright.plans import storage as storage_queries
from barwright.plans import training as training_queries
from barwright.session import get_session
from barwright.sources import files
from barwright.sources.parquet import write_parquet
from barwright.streaming import tables, views


class Group(typing.NamedTuple):
    """A command group's help text and the modules that provide its subcommands."""

    purpose: str
    modules: Sequence[types.ModuleType]


COMMAND_GROUPS = {
    "job": Group(
        "Run a batch job on input paths.",
        (storage, features, updates, training, scoring),
    ),
    "stream": Group(
        "Run a streaming job on a folder in which files arrive.", (tables, views)
    ),
    "query": Group(
        "Run a named query on a data folder.",
        (
            storage_queries,
            profiles,
            indicators,
            datasets,
            training_queries,
            predictions,
            dashboard,
            streams,
        ),
    ),
}

PARSERS = {str: str, int: int, float: float, datetime.date: datetime.date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Group] = COMMAND_GROUPS
) -> None:
    """Run a command and print its result, optionally saving it as Parquet."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    spark = get_session(args.master)
    try:
        if args.save_to and files.exists(spark, args.save_to):
            raise FileExistsError(f"{args.save_to} already exists; choose a new folder")
        result = args.command(spark, **_build_kwargs(args.command, args))
        if args.save_to:
            result = write_parquet(result, args.save_to)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"barwright: {error}") from error
    result.show(args.show, truncate=40)


def build_parser(
    offered: Mapping[str, Group] = COMMAND_GROUPS,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given command groups."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs; by default, where spark-submit says"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="store the whole result as Parquet in a new folder",
    )

    parser = argparse.ArgumentParser(
        prog="barwright", description="Price-bar analytics on Spark."
    )
    groups = parser.add_subparsers(required=True, metavar="KIND")
    for group, (help_text, modules) in offered.items():
        commands = groups.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for command in (
            command for module in modules for command in discover_commands(module)
        ):
            doc = inspect.getdoc(command)
            summary = doc.splitlines()[0].replace("%", "%%")
            subparser = commands.add_parser(
                command.__name__, help=summary, description=doc, parents=[common]
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
    return parser


def discover_commands(module: types.ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in the module that take a ``spark`` parameter."""
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        ):
            if "spark" in inspect.signature(member).parameters:
                yield member


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI argument for each parseable parameter, expanding dataclasses into one argument per field."""
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        flag = "--" + parameter.name.replace("_", "-")
        element_type = (typing.get_args(param_type) or (param_type,))[0]
        option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=PARSERS[element_type])
        elif element_type not in PARSERS:
            parser.set_defaults(**{parameter.name: parameter.default})
        elif typing.get_origin(param_type) is Sequence:
            parser.add_argument(
                flag, type=PARSERS[element_type], nargs="+", **option_kwargs
            )
        elif (
            types.NoneType in typing.get_args(param_type)
            and parameter.default is not None
        ):
            option_kwargs["help"] += "; give no value to leave it open"
            parser.add_argument(
                flag, type=PARSERS[element_type], nargs="?", **option_kwargs
            )
        else:
            parser.add_argument(flag, type=PARSERS[element_type], **option_kwargs)


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        is_settings = dataclasses.is_dataclass(param_type)
        kwargs[parameter.name] = (
            param_type(**_build_kwargs(param_type, args))
            if is_settings
            else getattr(args, parameter.name)
        )
    return kwargs
