"""Ingestion jobs, each building its output table from the input tables in a new work folder."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.deliveries import arrival_cutoffs, split_by_arrival
from footfall.plans.ingest import audit, merging, retention
from footfall.plans.ingest.file_reload import UploadedRequests
from footfall.plans.ingest.loading import IncrementalLoader
from footfall.plans.ingest.rollups import DailyUrlRollup, HostProfiles
from footfall.plans.ingest.warehouse import RequestWarehouse
from footfall.sources.tables import (
    access_log,
    archived_requests,
    logged_requests,
    read_timestamped_requests,
    read_table,
)
from footfall.storage.workspace import materialize, create_work_folder

# Retention policy for the archive.
KEEP_FROM = date(2026, 2, 23)
UNMASKED_FROM = date(2026, 3, 9)


def incremental_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log in three incremental runs and return the deduplicated request table."""
    lines = access_log(spark, data_dir)
    loader = IncrementalLoader(spark, create_work_folder(spark, "requests"))
    for cutoff in arrival_cutoffs(lines, "received_at", parts=3):
        loader.load(lines, until=cutoff)
    return loader.requests()


def log_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads in two runs and return the current version of each file."""
    uploads = read_table(spark, data_dir, "log_files")
    uploaded_requests = UploadedRequests(
        spark, create_work_folder(spark, "uploaded-requests")
    )
    for upload_batch in split_by_arrival(uploads, "uploaded_at", parts=2):
        uploaded_requests.load(upload_batch)
    return uploaded_requests.files()


def daily_url_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily metrics per URL from the archive, then upsert from the current log."""
    rollup = DailyUrlRollup(spark, create_work_folder(spark, "rollup"))
    rollup.merge(archived_requests(spark, data_dir), batch=0)
    rollup.merge(read_timestamped_requests(spark, data_dir), batch=1)
    return rollup.read()


def host_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build host profiles from the archive, then upsert from the current log."""
    profiles = HostProfiles(spark, create_work_folder(spark, "profiles"))
    profiles.merge(archived_requests(spark, data_dir), batch=0)
    profiles.merge(logged_requests(spark, data_dir), batch=1)
    return profiles.read()


def request_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in two batches and return every request with its host, page and agent."""
    lookup_names = ("ip_ranges", "site_pages", "agent_rules")
    lookups = {name: read_table(spark, data_dir, name) for name in lookup_names}
    warehouse = RequestWarehouse(spark, create_work_folder(spark, "warehouse"))
    warehouse.load(archived_requests(spark, data_dir), "archive", batch=0, **lookups)
    warehouse.load(logged_requests(spark, data_dir), "log", batch=1, **lookups)
    return warehouse.read()


def merge_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all servers' lines chronologically, write them to text files and return them."""
    return merging.merge_server_logs(
        access_log(spark, data_dir), create_work_folder(spark, "merged-log")
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive with expired days dropped and hosts masked in the next oldest."""
    database = f"footfall_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{path}}",
        path=create_work_folder(spark, "archive"),
    )
    table = f"{database}.request_archive"
    try:
        retention.save_by_day(archived_requests(spark, data_dir), table)
        retention.apply_retention(spark, table, KEEP_FROM, UNMASKED_FROM)
        return materialize(spark.table(table).drop("day"), "retained")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def log_quality_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate, late and misdated lines per server and day."""
    return audit.log_quality_by_server(access_log(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's log delivery latency and whether its clock runs ahead."""
    return audit.delivery_delays(access_log(spark, data_dir))


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in each server's log."""
    return audit.logging_gaps(access_log(spark, data_dir))
