"""End-to-end log analysis: read the log, parse it once, and print every report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.functions.statuses import is_error
from footfall.operators.parsing import parse_logs
from footfall.plans.summary import reports, view
from footfall.sources.text import read_logs
from footfall.storage.workspace import materialize


def analyze_log(
    spark: SparkSession, path: str, further: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Print the reports for the log files at `path` and return them as `report`, `key`, `value`.

    Lines are parsed once into a Parquet table, so each report reads only the columns it needs.
    The table remains queryable as `logs_view`. Set `further` to include `build_extra_reports`.
    """
    requests = materialize(parse_logs(read_logs(spark, path)), "requests")
    view.register_view(requests)
    requests.printSchema()
    reports.preview(requests).show(truncate=False)

    results = build_main_reports(requests) | (
        build_extra_reports(requests, zone) if further else {}
    )
    sql_results = {
        "top_statuses (SQL)": view.top_statuses_sql(spark),
        "top_urls (SQL)": view.top_urls_sql(spark),
    }
    combined_reports = materialize(union_reports(results | sql_results), "reports")
    print_reports(combined_reports, [*results, *sql_results])
    return combined_reports.filter(F.col("report").isin(*results))


def build_main_reports(requests: DataFrame) -> dict[str, DataFrame]:
    """Build the total, status, URL and 404 reports. Those based on status counts share one scan."""
    status_counts = reports.status_counts(requests)
    error_count = sum_or_zero(F.when(is_error(), F.col("count")))
    return {
        "total_requests": status_counts.agg(
            sum_or_zero("count").alias("total_requests")
        ),
        "unique_hosts": reports.unique_hosts(requests),
        "status_counts": status_counts,
        "top_statuses": reports.top_statuses(requests),
        "top_urls": reports.top_urls(requests),
        "error_count": status_counts.agg(error_count.alias("error_count")),
        "top_not_found": reports.top_not_found(requests),
    }


def build_extra_reports(requests: DataFrame, zone: str = "UTC") -> dict[str, DataFrame]:
    """Build the status class, host, byte and hourly reports, with hours in time zone `zone`."""
    return {
        "status_class_counts": reports.status_class_counts(requests),
        "top_hosts": reports.top_hosts(requests),
        "total_bytes": reports.total_bytes(requests),
        "requests_by_hour": reports.requests_by_hour(requests, zone),
    }


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union named reports into `report`, `key`, `value` rows. Scalar reports have an empty key."""

    def to_long_format(name: str, result: DataFrame) -> DataFrame:
        first_col = result.columns[0]
        key, value = (
            (f"string({first_col})", "count")
            if "count" in result.columns
            else ("''", first_col)
        )
        return result.selectExpr(
            f"'{name}' AS report", f"{key} AS key", f"{value} AS value"
        )

    return reduce(
        DataFrame.unionByName, (to_long_format(*item) for item in results.items())
    )


def print_reports(combined_reports: DataFrame, report_names: list[str]) -> None:
    """Print top-k reports sorted by value and other reports sorted by key.

    Collecting to the driver is safe because the largest report has one row per status code.
    """
    rows = combined_reports.fillna("unknown").collect()
    rows.sort(key=lambda row: row.key.zfill(3) if row.key.isdigit() else row.key)
    for name in report_names:
        report_rows = [row for row in rows if row.report == name]
        if name.startswith("top_"):
            report_rows.sort(key=lambda row: -row.value)
        print(f"\n{name}")
        for row in report_rows:
            print(f"{row.value:>18,}  {row.key}".rstrip())
