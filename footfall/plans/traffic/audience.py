"""Audience reports: host bandwidth, retention, referrers and network providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.addresses import ADDRESS_BITS, address_number
from footfall.functions.draws import Draws
from footfall.functions.times import utc_week
from footfall.functions.urls import is_direct, referrer_host
from footfall.operators.lookups import with_narrowest_range
from footfall.operators.ordered import with_running_totals
from footfall.storage.workspace import materialize


def host_bandwidth_ranking(requests: DataFrame) -> DataFrame:
    """Rank all hosts by bytes sent, with the running total and cumulative share."""
    ranked = with_running_totals(
        requests.groupBy("ip").agg(measures.bytes_sent()),
        [F.desc("bytes"), "ip"],
        {"rank": F.lit(1), "running_bytes": F.col("bytes")},
    )
    share = F.try_divide("running_bytes", "running_bytes_end")
    return ranked.select(
        "ip", "bytes", "rank", "running_bytes", share.alias("running_share")
    )


def host_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping hosts by the week they were first seen."""
    host_weeks = (
        requests.filter(F.col("timestamp").isNotNull())
        .select("ip", utc_week("timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip")))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_size = F.max("hosts").over(Window.partitionBy("cohort_week"))
    return (
        host_weeks.groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("hosts"))
        .withColumn("retention", F.col("hosts") / cohort_size)
    )


def referrer_sources(requests: DataFrame, site_host: str) -> DataFrame:
    """Aggregate traffic by referrer host, classified as direct, internal, external or unknown."""
    host = F.col("referrer_host")
    source = (
        F.when(is_direct(), "direct")
        .when(host == "", "unknown")
        .when(host == site_host, "internal")
        .otherwise("external")
    )
    return (
        requests.withColumn("referrer_host", referrer_host())
        .groupBy(source.alias("source"), "referrer_host")
        .agg(measures.requests(), measures.hosts(), measures.bytes_sent())
    )


def with_provider(hosts: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add the `provider` of the narrowest range containing each host's IPv4 address.

    Input rows must be distinct. Non-IPv4 hosts and hosts that match no range get a null provider.
    """
    ranges = ip_ranges.selectExpr(
        "range_id AS id",
        "first_address AS first",
        "last_address AS last",
        "provider AS value",
    )
    ip_number = address_number(F.col("ip"))
    return with_narrowest_range(hosts, ip_number, ranges, ADDRESS_BITS, into="provider")


def network_traffic(requests: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Aggregate traffic by network provider, as resolved by `with_provider`."""
    traffic_aggs = measures.requests(), measures.errors(), measures.bytes_sent()
    host_traffic = materialize(
        requests.groupBy("ip").agg(*traffic_aggs), "host-traffic"
    )
    return (
        with_provider(host_traffic, ip_ranges)
        .groupBy("provider")
        .agg(
            F.count("*").alias("hosts"),
            *measures.sum_columns("requests", "errors", "bytes")
        )
        .select("provider", "requests", "hosts", "errors", "bytes")
    )


def sample_hosts(
    requests: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all requests from a random sample of hosts.

    Sampling depends only on the host and the seed, so it is consistent across different logs.
    """
    return requests.filter(Draws("ip", seed).chance("host sample", fraction))
