"""Reports on response sizes and the bandwidth saved by caching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_delivered
from footfall.functions.times import DAY, time_bucket_index
from footfall.functions.urls import extension, url_path
from footfall.operators.percentiles import exact_percentiles


def response_size_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarize non-null response sizes per status, with exact, non-interpolated percentiles."""
    total_size = F.sum(F.col("size").cast("decimal(19)") * F.col("count")).cast(
        "double"
    )
    summary = exact_percentiles(
        requests,
        ["status"],
        "size",
        percentiles,
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        (total_size / F.sum("count")).alias("mean_size"),
    )
    percentile_cols = (f"p{percentile}" for percentile in percentiles)
    return summary.selectExpr(
        "status",
        "rows AS requests",
        "min_size",
        *percentile_cols,
        "max_size",
        "mean_size",
    )


def cache_savings(requests: DataFrame) -> DataFrame:
    """Aggregate delivered GET requests and the bytes saved by 304 responses per file extension.

    A 304 saves the size of the latest full response for the same URL at or before its timestamp.
    That size is forward-filled within each day, then across days for the 304s still unmatched, so
    a hot URL's full history is never sorted in a single partition.
    """
    status = F.col("status")
    full_size = F.when((status == 200) & F.col("timestamp").isNotNull(), F.col("size"))
    per_second = (
        requests.filter((F.col("method") == "GET") & is_delivered())
        .groupBy("url", "timestamp")
        .agg(
            measures.requests(),
            F.count_if(status == 304).alias("not_modified"),
            measures.bytes_sent(),
            F.max(full_size).alias("full_size"),
        )
        .withColumn("day", time_bucket_index("timestamp", DAY))
    )
    traffic_aggs = measures.sum_columns("requests", "not_modified", "bytes")
    latest_size = F.last("full_size", ignorenulls=True)
    cached_size = F.col("cached_size")
    not_modified = F.col("not_modified")

    day_window = Window.partitionBy("url", "day").orderBy("timestamp")
    per_day = (
        per_second.withColumn("cached_size", latest_size.over(day_window))
        .groupBy("url", "day")
        .agg(
            *traffic_aggs,
            measures.sum_or_zero(not_modified * cached_size).alias("saved"),
            F.sum(F.when(cached_size.isNull(), not_modified)).alias("unmatched"),
            F.max_by("cached_size", "timestamp").alias("full_size"),
        )
    )
    prior_days_window = (
        Window.partitionBy("url")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    saved_bytes = F.col("saved") + F.zeroifnull(F.col("unmatched") * cached_size)
    return (
        per_day.withColumn("cached_size", latest_size.over(prior_days_window))
        .groupBy(extension(url_path()).alias("extension"))
        .agg(*traffic_aggs, F.sum(saved_bytes).alias("saved_bytes"))
    )
