"""CLI entry point. Builds one subcommand per function registered in `wordvote.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from wordvote import commands
from wordvote.session import build_session

_SETTINGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Stage failures propagate, so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wordvote").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        "wordvote", description="Classify documents on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if get_origin(annotation) is Literal:
        settings = {"choices": get_args(annotation)}
    else:
        settings = _SETTINGS_BY_TYPE.get(annotation, {})
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **settings)
    else:
        option = f"--{_to_kebab_case(parameter.name)}"
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **settings
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
