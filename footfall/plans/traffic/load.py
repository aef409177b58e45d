"""Traffic time series. Days are in UTC unless a time zone is given."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import status_class
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    is_weekend,
    add_seconds,
    time_bucket_start,
    utc_day,
    weekday,
)
from footfall.operators.sliding import with_sliding_aggregates

# Bandwidth is billed at the 95th percentile of five-minute samples: the 274th of a day's 288.
_BILLING_INTERVAL = 5 * MINUTE
_BILLING_P95_RANK = 274


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Count `requests` per UTC `hour_start`, omitting hours with no requests."""
    timestamped = requests.filter(F.col("timestamp").isNotNull())
    return timestamped.groupBy(
        time_bucket_start("timestamp", HOUR).alias("hour_start")
    ).agg(measures.requests())


def fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill `hourly_requests` output to whole days and add `day`, `hour` and `weekend`."""
    by_hour = F.map_from_entries(
        F.collect_list(F.struct(hour_of_day("hour_start"), "requests"))
    )
    return (
        hourly_counts.groupBy(time_bucket_start("hour_start", DAY).alias("midnight"))
        .agg(by_hour.alias("by_hour"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            add_seconds("midnight", F.col("hour") * HOUR).alias("hour_start"),
            F.zeroifnull(F.try_element_at("by_hour", "hour")).alias("requests"),
            utc_day("midnight").alias("day"),
            "hour",
            is_weekend("midnight").alias("weekend"),
        )
    )


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Compute summary metrics for each day with requests.

    `hosts_7d` is the exact distinct host count over the seven days ending on that day.
    `weekly_change` is the change in requests from a week earlier, or null if that day had none.
    """
    host_days = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy("ip", utc_day("timestamp").alias("seen"))
        .agg(measures.requests(), measures.errors(), measures.bytes_sent())
    )
    # Expand each host-day to seven days, stopping before the host is next seen. This gives one row
    # per host and active day, so a plain count equals a distinct count.
    next_seen = F.lead("seen").over(Window.partitionBy("ip").orderBy("seen"))
    active_host_days = host_days.withColumn(
        "until", F.least(F.date_add("seen", 6), F.date_sub(next_seen, 1))
    ).withColumn("day", F.expr("explode(sequence(unix_date(seen), unix_date(until)))"))

    has_requests = F.col("day") == F.unix_date("seen")
    traffic_aggs = [
        F.sum(F.when(has_requests, F.col(name))).alias(name)
        for name in ("requests", "errors", "bytes")
    ]
    daily_totals = (
        active_host_days.groupBy("day")
        .agg(
            *traffic_aggs,
            F.count_if(has_requests).alias("hosts"),
            F.count("*").alias("hosts_7d"),
        )
        .filter(F.col("hosts") > 0)
    )
    previous_week_window = (
        Window.partitionBy(F.pmod("day", 7)).orderBy("day").rangeBetween(-7, -7)
    )
    weekly_change = F.col("requests") - F.max("requests").over(previous_week_window)
    return (
        daily_totals.withColumn("weekly_change", weekly_change)
        .withColumn("day", F.date_from_unix_date("day"))
        .select(
            "day", "requests", "hosts", "errors", "bytes", "hosts_7d", "weekly_change"
        )
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, hosts and bytes by day, method and status class, with all subtotals.

    `level` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for day, 2 for method and
    1 for status class. It distinguishes subtotal rows from requests with a null day.
    """
    dimensions = ["day", "method", "status_class"]
    # Pre-aggregate by host, because the cube expands each input row into eight.
    per_host = (
        requests.withColumns(
            {"day": utc_day("timestamp"), "status_class": status_class()}
        )
        .groupBy(*dimensions, "ip")
        .agg(measures.requests(), measures.bytes_sent())
    )
    return (
        per_host.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            measures.hosts(),
            *measures.sum_columns("requests", "bytes"),
        )
        .select("level", *dimensions, "requests", "hosts", "bytes")
    )


def local_week_profile(requests: DataFrame, time_zone: str) -> DataFrame:
    """Count requests and hosts for each of the 168 hours of the week in `time_zone`."""
    hourly_counts = (
        requests.withColumns(
            {
                "weekday": weekday("timestamp", time_zone),
                "hour": hour_of_day("timestamp", time_zone),
            }
        )
        .groupBy("weekday", "hour")
        .agg(measures.requests(), measures.hosts())
    )
    all_hours = requests.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return all_hours.join(hourly_counts, ["weekday", "hour"], "left").fillna(0)


def peak_load(requests: DataFrame) -> DataFrame:
    """Compute daily peak requests per second and sliding minute, and p95 and max bandwidth.

    A sliding minute is assigned to the day of its last second. Bandwidth is measured in
    five-minute slots, and idle slots count as 0 bytes.
    """
    per_second = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy("timestamp")
        .agg(measures.requests(), measures.bytes_sent())
    )
    sliding_counts = with_sliding_aggregates(
        per_second, [], 1 - MINUTE, 0, {"peak_minute": F.sum("requests")}
    )
    peak_aggs = [
        F.max("peak_second").alias("peak_second"),
        F.max("peak_minute").alias("peak_minute"),
        measures.argmax("peak_minute_end", by="peak_minute").alias("peak_minute_end"),
    ]
    per_slot = (
        sliding_counts.withColumnsRenamed(
            {"requests": "peak_second", "timestamp": "peak_minute_end"}
        )
        .groupBy(time_bucket_start("peak_minute_end", _BILLING_INTERVAL).alias("slot"))
        .agg(*peak_aggs, *measures.sum_columns("bytes"))
    )
    zero_padding = F.array_repeat(
        F.lit(0), (DAY // _BILLING_INTERVAL - F.count("*")).cast("int")
    )
    sorted_slot_bytes = F.sort_array(F.concat(F.collect_list("bytes"), zero_padding))
    return per_slot.groupBy(utc_day("slot").alias("day")).agg(
        *peak_aggs,
        F.element_at(sorted_slot_bytes, _BILLING_P95_RANK).alias("p95_slot_bytes"),
        F.element_at(sorted_slot_bytes, -1).alias("max_slot_bytes"),
    )
