"""Entry points that replay the current log through each streaming job in a new work directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import access_log, archived_requests
from footfall.storage.workspace import create_work_folder
from footfall.streaming.carts import AbandonedCarts
from footfall.streaming.ingest import LogIngest
from footfall.streaming.logins import LoginAlerts
from footfall.streaming.report import RunningReport
from footfall.streaming.sources import replay, replay_as_text
from footfall.streaming.totals import HostCounts, NewNotFound
from footfall.streaming.visits import Visits
from footfall.streaming.windows import ErrorAlerts, HourlyTopUrls, WindowTraffic


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the main reports incrementally as the log arrives in text files."""
    job = RunningReport(spark, create_work_folder(spark, "running-report"))
    return replay_as_text(job, access_log(spark, data_dir))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated request table from incoming lines."""
    job = LogIngest(spark, create_work_folder(spark, "requests"))
    return replay(job, access_log(spark, data_dir))


def stream_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running request and byte totals per host."""
    job = HostCounts(spark, create_work_folder(spark, "host-counts"))
    return replay(job, access_log(spark, data_dir))


def stream_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic in five-minute windows, excluding late-arriving requests."""
    job = WindowTraffic(spark, create_work_folder(spark, "window-traffic"))
    return replay(job, access_log(spark, data_dir))


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the servers and 15-minute windows with a high server error rate."""
    job = ErrorAlerts(spark, create_work_folder(spark, "error-alerts"))
    return replay(job, access_log(spark, data_dir))


def stream_hourly_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per hour."""
    job = HourlyTopUrls(spark, create_work_folder(spark, "hourly-top-urls"))
    return replay(job, access_log(spark, data_dir))


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits, extending and merging sessions as late data arrives."""
    job = Visits(spark, create_work_folder(spark, "visits"))
    return replay(job, access_log(spark, data_dir))


def stream_new_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 404s on paths that never failed in the archive."""
    archive = archived_requests(spark, data_dir)
    job = NewNotFound(spark, create_work_folder(spark, "new-not-found"), archive)
    return replay(job, access_log(spark, data_dir))


def stream_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that follow repeated failures."""
    job = LoginAlerts(spark, create_work_folder(spark, "login-alerts"))
    return replay(job, access_log(spark, data_dir))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions not followed by a checkout within an hour."""
    job = AbandonedCarts(spark, create_work_folder(spark, "abandoned-carts"))
    return replay(job, access_log(spark, data_dir))
