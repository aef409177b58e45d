"""Approximate distinct host counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import utc_day
from footfall.functions.urls import url_path
from footfall.operators.ordered import with_running_totals
from footfall.operators.skew import join_lookup
from footfall.plans.sketches.lanes import merge_salt

# A sketch uses at most 2^precision bytes and has a standard error of about 1 / 2^(precision / 2).
# Daily sketches are few and get merged, so they use a higher precision than the many path sketches.
DAY_PRECISION = 16
PATH_PRECISION = 14


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """Return one row per UTC `day`, with its `requests` count and an HLL sketch of its `hosts`.

    Persist the result to compute host counts and overlaps for any period without rescanning.
    """
    return (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"), merge_salt())
        .agg(measures.requests(), F.hll_sketch_agg("ip", DAY_PRECISION).alias("hosts"))
        .groupBy("day")
        .agg(*measures.sum_columns("requests"), F.hll_union_agg("hosts").alias("hosts"))
    )


def approx_unique_hosts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into requests and estimated hosts per day, per week and overall."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)",
    )
    return (
        periods.groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            *measures.sum_columns("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts_estimate"),
        )
        .drop("period")
    )


def approx_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection of hosts for each pair of days, from daily sketches.

    The result size depends on the number of days, not on traffic volume. Pairs are generated from
    day indices and repartitioned across the cluster before the sketches are joined in.
    """
    days = with_running_totals(
        sketches.select("day", "hosts"), ["day"], {"number": F.lit(1)}
    )
    earlier_index = F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias(
        "first_number"
    )
    pairs = days.filter("number > 1").select("number", earlier_index)
    repartitioned = pairs.repartition(
        days.sparkSession.sparkContext.defaultParallelism, *pairs.columns
    )
    first_days = days.selectExpr(
        "number first_number", "day first_day", "hosts first_hosts"
    )
    with_first_day = join_lookup(repartitioned, first_days, ["first_number"])

    def estimate_cardinality(sketch: Column | str) -> Column:
        return F.hll_sketch_estimate(sketch)

    union_size = estimate_cardinality(F.hll_union("first_hosts", "hosts"))
    intersection_size = (
        estimate_cardinality("first_hosts") + estimate_cardinality("hosts") - union_size
    )
    return join_lookup(with_first_day, days, ["number"], hot_in=pairs).select(
        "first_day",
        F.col("day").alias("second_day"),
        union_size.alias("either_estimate"),
        F.least(F.greatest(intersection_size, F.lit(0)), union_size).alias(
            "both_estimate"
        ),
    )


def approx_path_audience(requests: DataFrame) -> DataFrame:
    """Return the request count and estimated distinct host count for each path."""
    sketch = F.hll_sketch_agg("ip", PATH_PRECISION)
    return (
        requests.groupBy(url_path().alias("path"))
        .agg(measures.requests(), F.hll_sketch_estimate(sketch).alias("hosts_estimate"))
        .filter(F.col("path") != "")
    )
