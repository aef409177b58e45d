"""Standard reports on the current log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.parsing import filter_valid_lines
from footfall.plans.summary import reports, view
from footfall.plans.summary.analysis import analyze_log
from footfall.sources.tables import access_log, read_not_found_requests, logged_requests
from footfall.sources.text import filter_single_line_rows, write_logs
from footfall.storage.workspace import scratch_folder


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to text files, analyze them and return the main reports in one table."""
    with scratch_folder(spark, "log-text") as path:
        write_logs(filter_single_line_rows(access_log(spark, data_dir)), path)
        return analyze_log(spark, path)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest requests."""
    requests = logged_requests(spark, data_dir)
    return reports.preview(
        requests.orderBy(F.asc_nulls_last("timestamp"), *requests.columns)
    )


def requests_with_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a non-empty URL."""
    return reports.requests_with_url(logged_requests(spark, data_dir))


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests, with 404s flagged."""
    return reports.error_requests(logged_requests(spark, data_dir))


def not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with status 404."""
    return reports.not_found_requests(read_not_found_requests(spark, data_dir))


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests."""
    return reports.total_requests(filter_valid_lines(access_log(spark, data_dir)))


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts."""
    return reports.unique_hosts(logged_requests(spark, data_dir))


def error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 4xx and 5xx responses."""
    return reports.error_count(logged_requests(spark, data_dir))


def total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes sent."""
    return reports.total_bytes(logged_requests(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return reports.status_counts(logged_requests(spark, data_dir))


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status class, such as 2xx."""
    return reports.status_class_counts(logged_requests(spark, data_dir))


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL."""
    return reports.url_counts(logged_requests(spark, data_dir))


def not_found_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses per URL."""
    return reports.not_found_counts(read_not_found_requests(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host."""
    return reports.host_counts(logged_requests(spark, data_dir))


def requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour of the day, in UTC."""
    return reports.requests_by_hour(logged_requests(spark, data_dir))


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent status codes."""
    return reports.top_statuses(logged_requests(spark, data_dir))


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested URLs."""
    return reports.top_urls(logged_requests(spark, data_dir))


def top_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten URLs with the most 404s."""
    return reports.top_not_found(read_not_found_requests(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hosts with the most requests."""
    return reports.top_hosts(logged_requests(spark, data_dir))


def register_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requests as the temporary view `logs_view` and return it."""
    view.register_view(logged_requests(spark, data_dir))
    return spark.table(view.VIEW)


def top_statuses_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view for the five most frequent status codes."""
    register_view(spark, data_dir)
    return view.top_statuses_sql(spark)


def top_urls_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view for the ten most requested URLs."""
    register_view(spark, data_dir)
    return view.top_urls_sql(spark)


def sql_view_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view for the top status codes and URLs, combined in one table."""
    register_view(spark, data_dir)
    return view.sql_view_reports(spark)
