"""Commands that read or write log files."""

from argparse import Namespace
from pathlib import Path

from footfall.cli.arguments import Subparsers, add_command, instant, session
from footfall.operators.parsing import format_logs
from footfall.plans.ingest.merging import merge_server_logs
from footfall.plans.lines.conversion import convert_logs
from footfall.plans.lines.local_time import localize_log
from footfall.plans.security.export import export_pseudonymized
from footfall.plans.summary.analysis import analyze_log
from footfall.plans.synthetic.timeline import DEFAULT_START, write_synthetic_log
from footfall.sources.text import read_logs, write_logs

_LOG_FILES_HELP = "a log file, a folder of them or a glob pattern"
_LOG_FOLDER_HELP = "the folder for the log files; earlier output there is replaced"
_TIME_ZONE_HELP = "the time zone of the clock, such as Europe/Paris"


def add_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, "analyze", analyze)
    parser.add_argument("path", help=_LOG_FILES_HELP)
    parser.add_argument(
        "-o", "--output", help="a new folder in which to save the reports"
    )
    parser.add_argument("--zone", default="UTC", help=_TIME_ZONE_HELP)

    parser = add_command(subparsers, "parse", parse)
    parser.add_argument("path", help=_LOG_FILES_HELP)
    parser.add_argument(
        "-o", "--output", required=True, help="a new folder for the requests"
    )
    parser.add_argument(
        "--quarantine", required=True, help="a new folder for the invalid lines"
    )

    parser = add_command(subparsers, "export", export)
    parser.add_argument("requests", help="a Parquet table of requests")
    parser.add_argument("-o", "--output", required=True, help=_LOG_FOLDER_HELP)
    parser.add_argument("--compression", default="none", help="such as gzip or bzip2")

    parser = add_command(subparsers, "merge", merge)
    parser.add_argument("lines", help="a Parquet table of delivered lines")
    parser.add_argument("-o", "--output", required=True, help=_LOG_FOLDER_HELP)

    parser = add_command(subparsers, "generate", generate)
    parser.add_argument(
        "-n", "--lines", type=int, default=1000, help="how many lines to write"
    )
    parser.add_argument("-o", "--output", required=True, help=_LOG_FOLDER_HELP)
    parser.add_argument(
        "--start", type=instant, default=DEFAULT_START, help="an ISO time"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same log"
    )
    parser.add_argument("--zone", default="UTC", help=_TIME_ZONE_HELP)

    parser = add_command(subparsers, "localize", localize)
    parser.add_argument("path", help=_LOG_FILES_HELP)
    parser.add_argument("-o", "--output", required=True, help=_LOG_FOLDER_HELP)
    parser.add_argument("--zone", default="UTC", help=_TIME_ZONE_HELP)

    parser = add_command(subparsers, "pseudonymize", pseudonymize)
    parser.add_argument("lines", help="a Parquet table of delivered lines")
    parser.add_argument(
        "-o", "--output", required=True, help="a new folder for the export"
    )
    parser.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="the same secret gives the same pseudonyms",
    )


def analyze(options: Namespace) -> None:
    """Print the standard reports on log files."""
    reports = analyze_log(
        session(options), options.path, further=True, zone=options.zone
    )
    if options.output:
        reports.write.parquet(options.output)


def parse(options: Namespace) -> None:
    """Parse log files into a Parquet table of requests and quarantine invalid lines."""
    spark = session(options)
    valid_count, rejected_count = convert_logs(
        spark, options.path, options.output, options.quarantine
    )
    print(f"{valid_count:,} requests, {rejected_count:,} rejected lines")


def export(options: Namespace) -> None:
    """Write a table of requests as log files."""
    lines = format_logs(session(options).read.parquet(options.requests))
    write_logs(lines, options.output, compression=options.compression)


def merge(options: Namespace) -> None:
    """Merge lines from all servers into a single log sorted by time."""
    merge_server_logs(session(options).read.parquet(options.lines), options.output)


def generate(options: Namespace) -> None:
    """Generate a synthetic log for load tests."""
    write_synthetic_log(
        session(options),
        options.lines,
        options.output,
        options.start,
        options.seed,
        options.zone,
    )


def localize(options: Namespace) -> None:
    """Convert log files to one time zone, partition them by local date and analyze them."""
    localize_log(
        read_logs(session(options), options.path), options.output, options.zone
    )


def pseudonymize(options: Namespace) -> None:
    """Export a log with pseudonymized hosts for external analysts."""
    lines = session(options).read.parquet(options.lines)
    export_pseudonymized(lines, options.secret_file.read_bytes(), options.output)
