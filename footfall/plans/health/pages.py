"""Endpoint error rates, broken links and newly broken paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures, statuses
from footfall.functions.times import utc_day
from footfall.functions.urls import fold_ids, referrer_host, referrer_path, url_path


def endpoint_health(requests: DataFrame) -> DataFrame:
    """Aggregate traffic and errors per method and endpoint (the path with its IDs normalized)."""
    return (
        requests.filter(url_path() != "")
        .groupBy("method", fold_ids(url_path()).alias("endpoint"))
        .agg(
            measures.requests(),
            F.count_if(statuses.is_client_error()).alias("client_errors"),
            measures.server_errors(),
            measures.share(statuses.is_error()).alias("error_rate"),
            measures.bytes_sent(),
        )
    )


def broken_links(requests: DataFrame, site_host: str) -> DataFrame:
    """Aggregate 404 responses by referring page and missing path.

    `internal` flags links on the site itself, which its owner can fix.
    """
    return (
        requests.filter(statuses.is_not_found())
        .withColumn("referrer_host", referrer_host())
        .filter(F.col("referrer_host") != "")
        .groupBy(
            "referrer_host",
            referrer_path().alias("referrer_path"),
            url_path().alias("path"),
        )
        .agg(
            (F.col("referrer_host") == site_host).alias("internal"),
            measures.requests(),
            measures.hosts(),
            F.max("timestamp").alias("last_seen"),
        )
    )


def find_newly_broken_paths(requests: DataFrame, min_not_found: int = 3) -> DataFrame:
    """Find paths with at least `min_not_found` 404s since their last successful GET."""
    get_requests = requests.withColumns(
        {"path": url_path(), "day": utc_day("timestamp")}
    ).filter("method = 'GET' AND timestamp IS NOT NULL AND path <> ''")
    is_delivered = statuses.is_delivered()
    is_not_found = statuses.is_not_found()

    # A path's history is replicated for each day on which it has 404s. Adding the day to the join
    # key reduces skew by spreading a popular path's 404s over many tasks.
    path_window = Window.partitionBy("path")
    path_histories = (
        get_requests.filter(is_delivered | is_not_found)
        .groupBy("path", "day")
        .agg(
            F.count_if(is_delivered).alias("successes"),
            F.max(F.when(is_delivered, F.col("timestamp"))).alias("last_success"),
            F.max(F.when(is_not_found, F.col("timestamp"))).alias("last_missing"),
        )
        .withColumns(
            {
                "successes": F.sum("successes").over(path_window),
                "last_success": F.max("last_success").over(path_window),
            }
        )
        .filter("last_missing > last_success")
    )
    return (
        get_requests.filter(is_not_found)
        .groupBy("path", "day", "timestamp")
        .count()
        .join(path_histories, ["path", "day"])
        .filter("timestamp > last_success")
        .groupBy("path", "successes", "last_success")
        .agg(
            F.min("timestamp").alias("broken_since"), F.sum("count").alias("not_found")
        )
        .filter(F.col("not_found") >= min_not_found)
    )
