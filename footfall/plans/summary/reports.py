"""Standard reports on a DataFrame of requests.

Counts are exact, and strings are compared without normalization. Top-k reports break ties by key,
so results are deterministic. Scalar reports return a single row, with 0 for an empty log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import sum_of_sizes
from footfall.functions.statuses import is_error, is_not_found, status_class
from footfall.functions.times import hour_of_day
from footfall.operators.ranking import top

TOP_STATUSES = 5
TOP_URLS = 10
TOP_HOSTS = 10


def preview(requests: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` requests for inspecting the parsed output."""
    return requests.limit(n)


def requests_with_url(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("url") != "")


def error_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a 4xx or 5xx status, with a `not_found` flag for 404s."""
    return requests.filter(is_error()).withColumn("not_found", is_not_found())


def not_found_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(is_not_found())


def total_requests(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count("*").alias("total_requests"))


def unique_hosts(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count_distinct("ip").alias("unique_hosts"))


def error_count(requests: DataFrame) -> DataFrame:
    return error_requests(requests).agg(F.count("*").alias("error_count"))


def total_bytes(requests: DataFrame) -> DataFrame:
    """Return the total bytes sent and the number of requests excluded for having a null size."""
    return requests.agg(
        sum_of_sizes("size").alias("total_bytes"),
        F.count_if(F.col("size").isNull()).alias("unknown_sizes"),
    )


def status_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy("status").count()


def status_class_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy(status_class().alias("status_class")).count()


def url_counts(requests: DataFrame) -> DataFrame:
    """Count requests per URL, excluding requests without a URL."""
    return requests_with_url(requests).groupBy("url").count()


def not_found_counts(requests: DataFrame) -> DataFrame:
    """Count 404s per URL. The empty URL is included because it indicates a broken client."""
    return not_found_requests(requests).groupBy("url").count()


def host_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy("ip").count()


def requests_by_hour(requests: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count requests per hour in `zone` across all days. Unparseable timestamps get a null hour."""
    return (
        requests.groupBy(hour_of_day("timestamp", zone).alias("hour"))
        .count()
        .orderBy("hour")
    )


def top_statuses(requests: DataFrame, k: int = TOP_STATUSES) -> DataFrame:
    return top(status_counts(requests), [F.desc("count"), "status"], k)


def top_urls(requests: DataFrame, k: int = TOP_URLS) -> DataFrame:
    return top(url_counts(requests), [F.desc("count"), "url"], k)


def top_not_found(requests: DataFrame, k: int = TOP_URLS) -> DataFrame:
    return top(not_found_counts(requests), [F.desc("count"), "url"], k)


def top_hosts(requests: DataFrame, k: int = TOP_HOSTS) -> DataFrame:
    return top(host_counts(requests), [F.desc("count"), "ip"], k)
