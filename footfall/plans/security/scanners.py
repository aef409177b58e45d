"""Detect hosts that scan the site for nonexistent paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_not_found, is_success
from footfall.functions.times import utc_day
from footfall.functions.urls import url_path
from footfall.operators.graphs import connected_components
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import salted_join
from footfall.storage.workspace import materialize


def scanner_hosts(
    requests: DataFrame, min_paths: int = 10, min_404_ratio: float = 0.5
) -> DataFrame:
    """Return host-days with at least `min_paths` distinct 404 paths and `min_404_ratio` 404s."""
    probed_at = F.when(is_not_found(), F.col("timestamp"))
    return (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy("ip", utc_day("timestamp").alias("day"))
        .agg(
            measures.requests(),
            F.count_if(is_not_found()).alias("not_found"),
            F.count_distinct(F.when(is_not_found(), url_path())).alias("missing_paths"),
            F.min(probed_at).alias("first_probe"),
            F.max(probed_at).alias("last_probe"),
        )
        .filter(F.col("missing_paths") >= min_paths)
        .filter(F.col("not_found") >= F.col("requests") * min_404_ratio)
    )


def scanner_groups(requests: DataFrame, max_hosts: int = 20) -> DataFrame:
    """Group hosts into connected components, linking those that probe the same rare paths.

    A probe is a 404 without a referrer on a path with no successful requests. A path is rare if 2
    to `max_hosts` hosts probe it; widely probed paths are not evidence of coordination. Each group
    is identified by its minimum `ip`.
    """
    with_path = requests.withColumn("path", url_path())
    probes = with_path.filter(is_not_found()).filter("referrer = '-' AND path <> ''")
    # Keeping `max_hosts` + 1 hosts per path is enough to determine that a path is not rare.
    capped_hosts = top_per_group(
        probes.select("path", "ip").distinct(), ["path"], ["ip"], max_hosts + 1
    )
    edges = materialize(
        capped_hosts.groupBy("path")
        .agg(F.collect_list("ip").alias("hosts"))
        .filter(F.size("hosts").between(2, max_hosts))
        .join(with_path.filter(is_success()).select("path").distinct(), "path", "anti")
        .select(
            F.explode("hosts").alias("source"), F.array_min("hosts").alias("target")
        ),
        "rare-probes",
    )
    # Linking each host to the path's minimum host gives the same components as linking all pairs.
    members = connected_components(edges).selectExpr(
        "node AS ip", "component AS group_ip"
    )
    group_sizes = members.groupBy("group_ip").agg(F.count("*").alias("group_size"))
    path_counts = edges.groupBy(F.col("source").alias("ip")).count()
    return (
        salted_join(members, group_sizes, ["group_ip"])
        .join(path_counts, "ip")
        .select("ip", "group_ip", "group_size", F.col("count").alias("rare_paths"))
    )
