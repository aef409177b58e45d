"""Detect brute-force login attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import is_access_denied, is_success
from footfall.functions.times import MINUTE, add_seconds, time_bucket_index
from footfall.functions.urls import url_path
from footfall.operators.sessions import sessionize

LOGIN_PATH = "/login"


def login_attempts(requests: DataFrame, path: str = LOGIN_PATH) -> DataFrame:
    """Return timestamped login POSTs that succeeded or were denied, with a `failed` flag."""
    is_login = (F.col("method") == "POST") & (url_path() == path)
    has_time_and_outcome = F.col("timestamp").isNotNull() & (
        is_access_denied() | is_success()
    )
    return requests.filter(is_login & has_time_and_outcome).withColumn(
        "failed", is_access_denied()
    )


def login_brute_force(
    requests: DataFrame,
    max_gap: int = 5 * MINUTE,
    min_failures: int = 10,
    path: str = LOGIN_PATH,
) -> DataFrame:
    """Find per-host bursts of at least `min_failures` failed logins, up to `max_gap` seconds apart.

    `succeeded` is true if the host logged in during the burst or within `max_gap` seconds after it.
    """
    attempts = login_attempts(requests, path)
    bursts = (
        sessionize(
            attempts.filter("failed"), ["ip"], max_gap, [F.count("*").alias("failures")]
        )
        .filter(F.col("failures") >= min_failures)
        .withColumnsRenamed(
            {"session_start": "burst_start", "session_end": "burst_end"}
        )
    )
    successes = attempts.filter("NOT failed").select("ip", "timestamp").distinct()

    # Add a time bucket to the join key so a burst joins only its host's nearby successful logins.
    window_end = add_seconds("burst_end", max_gap)
    time_buckets = F.sequence(
        time_bucket_index("burst_start", max_gap),
        time_bucket_index(window_end, max_gap),
    )
    in_window = F.col("timestamp").between(F.col("burst_start"), window_end)
    return (
        bursts.withColumn("slot", F.explode(time_buckets))
        .join(
            successes.withColumn("slot", time_bucket_index("timestamp", max_gap)),
            ["ip", "slot"],
            "left",
        )
        .groupBy(*bursts.columns)
        .agg((F.count_if(in_window) > 0).alias("succeeded"))
    )
