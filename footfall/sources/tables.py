"""Input tables, stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.statuses import NOT_FOUND
from footfall.operators.parsing import (
    REQUEST_SCHEMA,
    parse_logs,
    parse_with_timestamp,
    parse_with_status,
)

# The site the logs come from. Passed to reports that separate internal from external traffic.
SITE_HOST = "www.shop.example"
SITE_ZONE = "Europe/Paris"

SCHEMAS = {
    # Raw lines as the collector received them from the web servers.
    "access_log": "line_id bigint, server string, received_at timestamp, raw_log string",
    # Parsed requests from previous weeks.
    "request_archive": REQUEST_SCHEMA,
    # Rotated log files uploaded by edge servers, plain text or gzip.
    "log_files": "upload_id bigint, file_name string, uploaded_at timestamp, content binary",
    # The site map. Paths are not unique.
    "site_pages": "path string, site_section string",
    # Bot classification labels for hosts.
    "host_labels": "label_id bigint, ip string, is_bot boolean, labelled_at timestamp",
    # IPv4 address ranges and their providers. Ranges may nest and overlap.
    "ip_ranges": "range_id bigint, first_address bigint, last_address bigint, provider string",
    # Token-matching rules for classifying user agents.
    "agent_rules": "rule_id bigint, priority int, token string, family string, is_bot boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the current log with their ingestion metadata."""
    return read_table(spark, data_dir, "access_log")


def logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current log and parse its valid lines into requests."""
    return parse_logs(access_log(spark, data_dir))


def read_timestamped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests in the current log that have a parseable timestamp."""
    return parse_with_timestamp(access_log(spark, data_dir))


def read_not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 404 requests in the current log, for reports that need no other status."""
    return parse_with_status(access_log(spark, data_dir), NOT_FOUND)


def archived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived requests from previous weeks."""
    return read_table(spark, data_dir, "request_archive")


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site map."""
    return read_table(spark, data_dir, "site_pages")
