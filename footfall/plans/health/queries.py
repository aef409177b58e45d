"""Health reports on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.health import incidents, pages
from footfall.plans.health.history import PathStatusHistory
from footfall.sources.tables import (
    SITE_HOST,
    archived_requests,
    read_not_found_requests,
    logged_requests,
)
from footfall.storage.workspace import create_work_folder


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and error rate per endpoint."""
    return pages.endpoint_health(logged_requests(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal and external pages whose links lead to 404s."""
    return pages.broken_links(read_not_found_requests(spark, data_dir), SITE_HOST)


def newly_broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths that used to work and now return 404."""
    return pages.find_newly_broken_paths(archived_requests(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the site mostly returned server errors."""
    return incidents.detect_outages(archived_requests(spark, data_dir))


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily availability and usage of a 1% error budget over a rolling four weeks."""
    return incidents.error_budget(archived_requests(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic, flagging large deviations from the baseline for that time of day."""
    return incidents.traffic_anomalies(archived_requests(spark, data_dir))


def failed_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each server error was followed by a successful retry."""
    return incidents.find_request_recoveries(archived_requests(spark, data_dir))


def path_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each path's live/moved/missing history from the archive, then merge the current log."""
    history = PathStatusHistory(spark, create_work_folder(spark, "path-history"))
    history.merge(archived_requests(spark, data_dir), batch=0)
    history.merge(logged_requests(spark, data_dir), batch=1)
    return history.read()
