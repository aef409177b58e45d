"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import SparkSession

from footfall.session import build_session


class Subparsers(Protocol):
    """The return type of `ArgumentParser.add_subparsers`."""

    def add_parser(self, name: str, **kwargs: str | None) -> ArgumentParser: ...


def add_command(
    subparsers: Subparsers, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register `handler` as subcommand `name`, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def session(options: Namespace) -> SparkSession:
    """Return the active SparkSession, or create one with the `--conf` settings."""
    return SparkSession.getActiveSession() or build_session(dict(options.conf))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
