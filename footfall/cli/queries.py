"""Commands that run the named queries on the input tables."""

import inspect
from argparse import Namespace

from footfall.catalog import discover_queries
from footfall.cli.arguments import Subparsers, add_command, session


def add_commands(subparsers: Subparsers) -> None:
    add_command(subparsers, "list", list_queries)

    parser = add_command(subparsers, "query", run_query)
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "-o", "--output", help="a new folder in which to save the result"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )


def list_queries(_: Namespace) -> None:
    """List the queries on the input tables."""
    for name, query in discover_queries().items():
        print(f"{name:27} {inspect.getdoc(query)}")


def run_query(options: Namespace) -> None:
    """Run a query on the input tables, and show or save its result."""
    result = discover_queries()[options.name](session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
