"""Command-line interface. Subcommands and their arguments are generated from the functions in :mod:`skytables.commands`."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from skytables.commands import COMMANDS
from skytables.plans.scratch import scratch_scope
from skytables.queries.listing import discover_queries
from skytables.session import build_session
from skytables.sources.lines import BadLineError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "skytables",
        description="Index, match, lay out and map sky catalogs with Spark.",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    subparsers.add_parser(
        "list-queries", help="Name and describe the ready-made queries."
    ).set_defaults(command=None)
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        hints = get_type_hints(command, include_extras=True)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter, *get_args(hints[parameter.name]))
    return parser


def _add_argument(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    arg_type: type,
    description: str,
) -> None:
    """Add a parameter to the parser: as a positional argument if it has no default, otherwise as an option."""
    option = f"--{parameter.name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(option, action="store_true", help=description)
        return
    type_kwargs = (
        {"choices": get_args(arg_type)}
        if get_origin(arg_type) is Literal
        else {"type": (get_args(arg_type) or [arg_type])[0]}
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=description, **type_kwargs)
    else:
        help_suffix = (
            "" if parameter.default is None else f" (default: {parameter.default})"
        )
        parser.add_argument(
            option,
            default=parameter.default,
            help=description + help_suffix,
            **type_kwargs,
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            report = command(spark, **arguments)
    except BadLineError as error:
        print(f"skytables: stopped at a bad line: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        print(f"skytables: {error}", file=sys.stderr)
        return 2
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"skytables: there is no {error.getMessageParameters()['path']}",
            file=sys.stderr,
        )
        return 2
    if report is not None:
        print(json.dumps(report, indent=2))
    return 0
