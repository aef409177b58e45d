"""Queries that run each log reading, parsing and writing step on the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import log_line
from footfall.operators import parsing
from footfall.plans.lines.local_time import localize_log
from footfall.plans.lines.recovery import RecoveredLines
from footfall.sources import tables, text
from footfall.sources.uploads import read_uploads_as_files
from footfall.storage.workspace import materialize, create_work_folder


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded log lines from a folder of plain and compressed files."""
    uploads = tables.read_table(spark, data_dir, "log_files")
    return read_uploads_as_files(uploads, create_work_folder(spark, "uploads"))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input lines that match the Combined Log Format."""
    return parsing.filter_valid_lines(tables.access_log(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines and their rejection reasons to a quarantine folder and return them."""
    return materialize(
        parsing.rejected_lines(tables.access_log(spark, data_dir)), "quarantine"
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine string fields from every line. All are empty for an invalid line."""
    return parsing.extract_fields(tables.access_log(spark, data_dir), keep=["line_id"])


def status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed status code of every valid line."""
    status = log_line.parse_status_code(F.col("status_str"))
    return _valid_fields(spark, data_dir).select(
        "line_id", "status_str", status.alias("status")
    )


def response_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed response size, in bytes, of every valid line."""
    size = log_line.response_size(F.col("size_str"))
    return _valid_fields(spark, data_dir).select(
        "line_id", "size_str", size.alias("size")
    )


def request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of every valid line."""
    timestamp = log_line.request_time(F.col("timestamp_str")).alias("timestamp")
    return _valid_fields(spark, data_dir).select("line_id", "timestamp_str", timestamp)


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid line into a typed request."""
    return parsing.parse_logs(tables.access_log(spark, data_dir))


def format_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the archived requests as log lines."""
    return parsing.format_logs(tables.archived_requests(spark, data_dir))


def write_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived requests to log files and read them back."""
    path = f"{create_work_folder(spark, 'export')}/archive/logs"
    text.write_logs(format_logs(spark, data_dir), path)
    return text.read_logs(spark, path)


def local_time_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid lines to the site's time zone, write them by local day and analyse them."""
    lines = tables.access_log(spark, data_dir).select("line_id", "raw_log")
    return localize_log(lines, create_work_folder(spark, "local-log"), tables.SITE_ZONE)


def rejected_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first successful repair to each rejected line and return the stored results."""
    recovered = RecoveredLines(spark, create_work_folder(spark, "recovered"))
    recovered.recover(tables.access_log(spark, data_dir), batch=0)
    return recovered.outcomes()


def _valid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_fields(spark, data_dir).filter(F.col("ip") != "")
