"""Approximate queries on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.sketches import audiences, distributions
from footfall.sources.tables import archived_requests, logged_requests
from footfall.storage.workspace import materialize


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per day, per week and overall, from materialized daily sketches."""
    return audiences.approx_unique_hosts(_materialize_daily_sketches(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hosts shared by each pair of days."""
    return audiences.approx_audience_overlap(
        _materialize_daily_sketches(spark, data_dir)
    )


def approx_path_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts that request each path."""
    return audiences.approx_path_audience(logged_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs and hosts account for at least 0.5% of all requests."""
    return distributions.approx_heavy_hitters(logged_requests(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size quantiles per day and status class."""
    return distributions.approx_size_quantiles(archived_requests(spark, data_dir))


def _materialize_daily_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    sketches = audiences.daily_host_sketches(archived_requests(spark, data_dir))
    return materialize(sketches, "daily-host-sketches")
