"""Outages, error budgets, traffic anomalies and recovery from failed requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures, times
from footfall.functions.statuses import is_server_error, is_success
from footfall.functions.times import DAY, MINUTE
from footfall.operators.sessions import sessionize
from footfall.operators.skew import join_lookup
from footfall.operators.sliding import with_sliding_aggregates
from footfall.plans.traffic.load import hourly_requests, fill_missing_hours
from footfall.storage.workspace import materialize


def detect_outages(
    requests: DataFrame,
    bucket_seconds: int = 15 * MINUTE,
    min_errors: int = 3,
    min_error_rate: float = 0.5,
) -> DataFrame:
    """Find outages: runs of consecutive time buckets with a high server error rate.

    A bucket of `bucket_seconds` is unhealthy if it has at least `min_errors` server errors, making
    up at least `min_error_rate` of its requests. `hosts_hit` counts the distinct hosts that
    received a server error during the outage.
    """
    timestamped = requests.filter(F.col("timestamp").isNotNull())
    errors = F.col("server_errors")
    unhealthy_buckets = (
        timestamped.groupBy(
            times.time_bucket_start("timestamp", bucket_seconds).alias("timestamp")
        )
        .agg(measures.requests(), measures.server_errors())
        .filter((errors >= min_errors) & (errors >= F.col("requests") * min_error_rate))
    )
    # One task sorts the unhealthy buckets. Their count is bounded by the time range, not traffic.
    outages = sessionize(
        unhealthy_buckets,
        [],
        bucket_seconds,
        measures.sum_columns("requests", "server_errors"),
    )
    first_bucket, last_bucket = (
        times.time_bucket_index(column, bucket_seconds)
        for column in ("session_start", "session_end")
    )
    outage_buckets = outages.select(
        F.col("session_start").alias("episode_start"),
        times.add_seconds("session_end", bucket_seconds).alias("episode_end"),
        "requests",
        "server_errors",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("slot"),
    )
    failed_requests = timestamped.filter(is_server_error()).withColumn(
        "slot", times.time_bucket_index("timestamp", bucket_seconds)
    )
    return (
        join_lookup(
            failed_requests.select("slot", "ip").distinct(), outage_buckets, ["slot"]
        )
        .groupBy("episode_start", "episode_end", "requests", "server_errors")
        .agg(F.count_distinct("ip").alias("hosts_hit"))
    )


def error_budget(
    requests: DataFrame, allowed_error_rate: float = 0.01, window_days: int = 28
) -> DataFrame:
    """Compute availability and rolling error budget usage per UTC day.

    `availability` is the fraction of the day's requests without a server error. `budget_used` is
    the error rate over the `window_days` calendar days ending with that day, divided by
    `allowed_error_rate`. A value above 1 means the site missed its target.
    """
    daily = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy(times.time_bucket_start("timestamp", DAY).alias("timestamp"))
        .agg(measures.requests(), measures.server_errors())
    )
    rolling_totals = {
        "recent_requests": F.sum("requests"),
        "recent_errors": F.sum("server_errors"),
    }
    return with_sliding_aggregates(
        daily, [], (1 - window_days) * DAY, 0, rolling_totals
    ).select(
        times.utc_day("timestamp").alias("day"),
        "requests",
        "server_errors",
        (1 - F.col("server_errors") / F.col("requests")).alias("availability"),
        (F.col("recent_errors") / F.col("recent_requests") / allowed_error_rate).alias(
            "budget_used"
        ),
    )


def traffic_anomalies(requests: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score every hour of each day with requests by its deviation from baseline traffic.

    An hour is compared with the same hour on all weekdays, or on all weekend days. `usual` is
    their median and `spread` their median absolute deviation, so the anomalies themselves do not
    skew the baseline.
    """
    baseline_window = Window.partitionBy("hour", "weekend")
    deviation = F.col("requests") - F.col("usual")
    score = deviation / F.greatest("spread", F.lit(1.0))
    return (
        fill_missing_hours(hourly_requests(requests))
        .withColumn("usual", F.median("requests").over(baseline_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumns({"score": score, "anomaly": F.abs(score) > threshold})
        .drop("day", "hour", "weekend")
    )


def find_request_recoveries(
    requests: DataFrame, max_wait_seconds: int = 10 * MINUTE
) -> DataFrame:
    """For each server error, find the same host's next successful retry of the request.

    Only a success 1 to `max_wait_seconds` seconds later counts. Failures of the same request in
    the same second share a row.
    """
    request_key = ["ip", "method", "url"]
    timestamped = requests.filter(F.col("timestamp").isNotNull())
    failures = timestamped.filter(is_server_error()).groupBy(*request_key, "timestamp")
    failures = materialize(failures.agg(F.count("*").alias("failures")), "failures")

    # Successes are numerous, so shuffle only those in a matching failure's time bucket or the next.
    def bucket_join_key(bucket_offset: int) -> Column:
        bucket = (
            times.time_bucket_index("timestamp", max(max_wait_seconds, 1))
            + bucket_offset
        )
        return F.xxhash64(*request_key, bucket)

    failure_keys = failures.select(
        F.explode(F.array(bucket_join_key(0), bucket_join_key(1))).alias("occasion")
    )
    successes = timestamped.filter(is_success()).select(
        *request_key, "timestamp", bucket_join_key(0).alias("occasion")
    )
    outcomes_per_second = (
        join_lookup(successes, failure_keys.distinct(), ["occasion"], "semi")
        .selectExpr(*request_key, "timestamp", "0L AS failures", "timestamp AS success")
        .unionByName(failures, allowMissingColumns=True)
        .groupBy(*request_key, "timestamp")
        .agg(*measures.sum_columns("failures"), F.max("success").alias("success"))
    )
    return (
        with_sliding_aggregates(
            outcomes_per_second,
            request_key,
            1,
            max_wait_seconds,
            {"recovered_at": F.min("success")},
        )
        .filter(F.col("failures") > 0)
        .select(
            *request_key,
            F.col("timestamp").alias("failed_at"),
            "failures",
            "recovered_at",
            times.seconds_between("timestamp", "recovered_at").alias("wait_seconds"),
        )
    )
