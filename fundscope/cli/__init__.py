"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from fundscope.cli import batch, reports, streams
from fundscope.cli.command import Run
from fundscope.jobs.page_loads import EmptyRunError

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fundscope",
        description="Find technology signals in research grants, on Spark.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 on failure and 2 for invalid arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundscope").setLevel(logging.INFO)
    try:
        return args.action(Run(args)) or 0
    except (EmptyRunError, FileNotFoundError) as error:
        print(f"fundscope: {error}", file=sys.stderr)
        return 1
