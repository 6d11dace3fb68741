"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tillworks.cli import checks, loading, serving, streams, upkeep
from tillworks.cli.options import Call, Command
from tillworks.contracts import ContractError
from tillworks.names import UnsafeNameError
from tillworks.sinks.table import UnknownVersionError

COMMANDS = [
    member
    for module in (loading, streams, serving, checks, upkeep)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a quality gate or check fails; exit with 2 on invalid input."""
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)

    call = parser.parse_args(argv, Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        return call.run(call) or 0
    except (ContractError, UnsafeNameError, UnknownVersionError) as error:
        parser.error(str(error))
