"""Estimate frequent items and quantiles in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import status_class
from footfall.functions.times import utc_day
from footfall.plans.sketches.lanes import merge_salt

_DIMENSIONS = ["url", "ip"]
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_heavy_hitters(
    requests: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate request counts for the URLs and hosts with at least `min_share` of all requests.

    The error is at most `max_error` times the total request count, and no item below
    `min_share - max_error` is returned. Each task builds one frequent-items sketch per dimension,
    and only the sketches are shuffled.
    """
    # A sketch with m counters has an error of at most 3.5 / m. Sizing it for half of `max_error`
    # allows a midpoint threshold that keeps every heavy hitter and excludes infrequent items.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_items = math.ceil(1 / (min_share - max_error))
    sketches = [
        F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS {column}")
        for column in _DIMENSIONS
    ]
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    return (
        requests.groupBy(merge_salt())
        .agg(measures.requests(), *sketches)
        .unpivot("requests", _DIMENSIONS, "dimension", "sketch")
        .groupBy("dimension")
        .agg(*measures.sum_columns("requests"), F.expr(top_k_expr).alias("items"))
        .selectExpr(
            "requests", "dimension", "inline(items) AS (item, requests_estimate)"
        )
        .filter(
            F.col("requests_estimate")
            >= F.col("requests") * (min_share - max_error / 2)
        )
        .filter(F.col("item") != "")
        .drop("requests")
    )


def approx_size_quantiles(requests: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 of non-null response sizes per UTC day and status class.

    Sizes are aggregated into integer KLL sketches, so every estimate is an observed size.
    """
    # The rank error of a sketch of size k very rarely exceeds 3 / k. Spark allows 8 to 65,535.
    k = min(max(math.ceil(3 / rank_error), 8), 65_535)
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    group_keys = utc_day("timestamp").alias("day"), status_class().alias("status_class")
    return (
        requests.filter("timestamp IS NOT NULL AND size IS NOT NULL")
        .groupBy(*group_keys, merge_salt())
        .agg(measures.requests(), F.kll_sketch_agg_bigint("size", k).alias("sizes"))
        .groupBy("day", "status_class")
        .agg(
            *measures.sum_columns("requests"),
            F.kll_merge_agg_bigint("sizes", k).alias("sizes"),
        )
        .select("day", "status_class", "requests", *quantiles)
    )
