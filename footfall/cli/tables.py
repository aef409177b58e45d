"""Table maintenance commands. All are idempotent, so a scheduler can safely retry them."""

from argparse import Namespace
from datetime import date

from footfall.cli.arguments import Subparsers, add_command, instant, session
from footfall.plans.health.history import PathStatusHistory
from footfall.plans.ingest.file_reload import UploadedRequests
from footfall.plans.ingest.loading import IncrementalLoader
from footfall.plans.ingest.retention import apply_retention
from footfall.plans.ingest.rollups import DailyUrlRollup, HostProfiles
from footfall.plans.ingest.warehouse import RequestWarehouse
from footfall.plans.lines.recovery import RecoveredLines
from footfall.sources.tables import read_table

ROLLUPS = {
    "daily-urls": DailyUrlRollup,
    "host-profiles": HostProfiles,
    "path-history": PathStatusHistory,
}

_FOLDER_HELP = "where the job keeps its tables"
_BATCH_HELP = "the number of this batch, counted from 0"


def add_commands(subparsers: Subparsers) -> None:
    parser = add_command(subparsers, "load", load)
    parser.add_argument("lines", help="the Parquet table of delivered lines")
    parser.add_argument("--folder", required=True, help=_FOLDER_HELP)
    parser.add_argument(
        "--until",
        type=instant,
        required=True,
        help="the ISO time up to which lines are complete",
    )

    parser = add_command(subparsers, "reload", reload)
    parser.add_argument("uploads", help="the Parquet table of uploaded files")
    parser.add_argument("--folder", required=True, help=_FOLDER_HELP)

    parser = add_command(subparsers, "roll-up", roll_up)
    parser.add_argument("rollup", choices=ROLLUPS)
    parser.add_argument("requests", help="a Parquet table with the new requests")
    parser.add_argument("--folder", required=True, help=_FOLDER_HELP)
    parser.add_argument("--batch", type=int, required=True, help=_BATCH_HELP)

    parser = add_command(subparsers, "warehouse", warehouse)
    parser.add_argument("requests", help="a Parquet table with the new requests")
    parser.add_argument(
        "--source", required=True, help="a name for where they come from"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the lookup tables"
    )
    parser.add_argument("--folder", required=True, help=_FOLDER_HELP)
    parser.add_argument("--batch", type=int, required=True, help=_BATCH_HELP)

    parser = add_command(subparsers, "recover", recover)
    parser.add_argument("lines", help="a Parquet table with `line_id` and `raw_log`")
    parser.add_argument("--folder", required=True, help=_FOLDER_HELP)
    parser.add_argument("--batch", type=int, required=True, help=_BATCH_HELP)

    parser = add_command(subparsers, "retain", retain)
    parser.add_argument("table", help="a catalog table of requests, partitioned by day")
    parser.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        required=True,
        help="earlier days are dropped",
    )
    parser.add_argument(
        "--unmasked-from",
        type=date.fromisoformat,
        required=True,
        help="earlier hosts are masked",
    )


def load(options: Namespace) -> None:
    """Incrementally load lines received since the last run into a requests table."""
    spark = session(options)
    IncrementalLoader(spark, options.folder).load(
        spark.read.parquet(options.lines), options.until
    )


def reload(options: Namespace) -> None:
    """Sync a requests table with the latest version of each uploaded file."""
    spark = session(options)
    UploadedRequests(spark, options.folder).load(spark.read.parquet(options.uploads))


def roll_up(options: Namespace) -> None:
    """Merge a batch of requests into a rollup table."""
    spark = session(options)
    rollup = ROLLUPS[options.rollup](spark, options.folder)
    rollup.merge(spark.read.parquet(options.requests), options.batch)


def warehouse(options: Namespace) -> None:
    """Load a batch of requests into a fact table with host, page and agent dimensions."""
    spark = session(options)
    lookup_names = ("ip_ranges", "site_pages", "agent_rules")
    lookups = {name: read_table(spark, options.data, name) for name in lookup_names}
    requests = spark.read.parquet(options.requests)
    RequestWarehouse(spark, options.folder).load(
        requests, options.source, options.batch, **lookups
    )


def recover(options: Namespace) -> None:
    """Repair rejected lines where possible and store the recovered requests."""
    spark = session(options)
    RecoveredLines(spark, options.folder).recover(
        spark.read.parquet(options.lines), options.batch
    )


def retain(options: Namespace) -> None:
    """Drop expired daily partitions of a requests table and mask hosts before the masking cutoff."""
    apply_retention(
        session(options), options.table, options.keep_from, options.unmasked_from
    )
