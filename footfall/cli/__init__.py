"""Command-line interface. See `python -m footfall --help`."""

import argparse
from collections.abc import Sequence

from footfall.cli import logs, queries, streams, tables
from footfall.cli.arguments import setting


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "footfall", description="Web access-log analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (logs, queries, tables, streams):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)
    options.run(options)
