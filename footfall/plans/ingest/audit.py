"""Audits of the completeness and latency of log delivery from the web servers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import sum_columns
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    utc_day,
)
from footfall.operators.deliveries import deduplicate_deliveries
from footfall.operators.parsing import parse_every_line, parse_with_timestamp
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.sessions import sessionize


def log_quality_by_server(lines: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Count delivered lines and data quality issues per server and arrival day.

    A line is `resent` if its ID was already received, `late` if it took over `late_after` seconds
    to arrive and `early` if its timestamp is after its arrival. A line may have several issues.
    """
    group_columns = ["server", utc_day("received_at").alias("day")]
    is_valid = F.col("valid")
    received_at = F.col("received_at")
    issue_conditions = {
        "rejected": ~is_valid,
        "bad_time": is_valid & F.col("timestamp").isNull(),
        "bad_size": is_valid & F.col("size").isNull(),
        "late": received_at > add_seconds("timestamp", late_after),
        "early": received_at < F.col("timestamp"),
    }
    issue_counts = [
        F.count_if(condition).alias(name)
        for name, condition in issue_conditions.items()
    ]
    parsed = parse_every_line(lines, keep=["server", "received_at"])
    quality_counts = parsed.groupBy(*group_columns).agg(
        F.count("*").alias("lines"), *issue_counts
    )
    # Count duplicates separately so that the raw log text is never shuffled.
    unique_counts = (
        deduplicate_deliveries(lines)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("firsts"))
    )
    duplicate_count = F.sum("lines") - F.zeroifnull(F.sum("firsts"))
    return (
        quality_counts.unionByName(unique_counts, allowMissingColumns=True)
        .groupBy("server", "day")
        .agg(
            *sum_columns("lines"),
            duplicate_count.alias("resent"),
            *sum_columns(*issue_conditions)
        )
    )


def delivery_delays(lines: DataFrame) -> DataFrame:
    """Compute per-server percentiles of the delay from request to log arrival, in whole seconds.

    The percentiles help size a streaming watermark, so duplicate deliveries are included.
    `clock_ahead` flags servers with a negative median delay. Lines with a null server are reported
    in a separate row.
    """
    delays = parse_with_timestamp(lines, keep=["server", "received_at"]).withColumn(
        "delay", seconds_between("timestamp", "received_at")
    )
    summary = exact_percentiles(delays, ["server"], "delay", (50, 95, 99))
    return summary.withColumnRenamed("rows", "lines").withColumn(
        "clock_ahead", F.col("p50") < 0
    )


def logging_gaps(
    lines: DataFrame, gap_threshold: int = 30 * MINUTE, max_clock_skew: int = 7 * DAY
) -> DataFrame:
    """Find gaps of more than `gap_threshold` seconds between consecutive requests to a server.

    Timestamps more than `max_clock_skew` seconds from their line's arrival are attributed to a
    faulty clock and ignored.
    """
    within_tolerance = F.col("received_at").between(
        add_seconds("timestamp", -max_clock_skew),
        add_seconds("timestamp", max_clock_skew),
    )
    lines_with_server = lines.filter(F.col("server").isNotNull())
    requests = parse_with_timestamp(
        lines_with_server, keep=["server", "received_at"]
    ).filter(within_tolerance)
    next_session_start = F.lead("session_start").over(
        Window.partitionBy("server").orderBy("session_start")
    )
    return (
        sessionize(requests, ["server"], gap_threshold)
        .select(
            "server",
            F.col("session_end").alias("gap_start"),
            next_session_start.alias("gap_end"),
        )
        .filter(F.col("gap_end").isNotNull())
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
