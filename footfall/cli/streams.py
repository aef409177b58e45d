"""Command for running streaming jobs."""

from argparse import Namespace

from footfall.cli.arguments import Subparsers, add_command, session
from footfall.streaming.carts import AbandonedCarts
from footfall.streaming.ingest import LogIngest
from footfall.streaming.logins import LoginAlerts
from footfall.streaming.report import RunningReport
from footfall.streaming.sources import arriving_lines, arriving_text
from footfall.streaming.totals import HostCounts, NewNotFound
from footfall.streaming.visits import Visits
from footfall.streaming.windows import ErrorAlerts, HourlyTopUrls, WindowTraffic

# These jobs only need the raw log line.
TEXT_JOBS = {
    "report": RunningReport,
    "host-counts": HostCounts,
    "hourly-top-urls": HourlyTopUrls,
    "visits": Visits,
}
# The remaining jobs also need the line's id, server or received timestamp.
JOBS = TEXT_JOBS | {
    "ingest": LogIngest,
    "window-traffic": WindowTraffic,
    "error-alerts": ErrorAlerts,
    "login-alerts": LoginAlerts,
    "abandoned-carts": AbandonedCarts,
    "new-not-found": NewNotFound,
}


def add_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, "watch", watch)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--inbox", required=True, help="where finished files arrive")
    parser.add_argument(
        "--text", action="store_true", help="they are log files, not Parquet"
    )
    parser.add_argument(
        "--folder", required=True, help="where the job keeps checkpoint and tables"
    )
    parser.add_argument("--archive", help="the Parquet table of earlier requests")
    parser.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show otherwise"
    )


def watch(options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if options.text and options.job not in TEXT_JOBS:
        raise SystemExit(f"--text works with {', '.join(TEXT_JOBS)}")
    if (options.job == "new-not-found") != bool(options.archive):
        raise SystemExit("new-not-found, and no other job, needs --archive")
    spark = session(options)
    archive_args = [spark.read.parquet(options.archive)] if options.archive else []
    job = JOBS[options.job](spark, options.folder, *archive_args)
    lines = (arriving_text if options.text else arriving_lines)(spark, options.inbox)
    if options.every:
        job.start(lines, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(lines)
        job.read().show(options.rows, truncate=False)
