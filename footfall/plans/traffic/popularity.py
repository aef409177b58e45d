"""Popularity rankings and trends for URLs, paths and directories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import utc_day, utc_week
from footfall.functions.urls import url_path
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import join_lookup
from footfall.storage.workspace import materialize, materialize_with_metric


def daily_top_urls(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` URLs by requests, with their previous-day rank among all URLs."""
    counts = materialize(
        requests.filter("timestamp IS NOT NULL AND url <> ''")
        .groupBy(utc_day("timestamp").alias("day"), "url")
        .agg(measures.requests()),
        "daily-urls",
    )
    previous_counts = counts.selectExpr(
        "date_add(day, 1) AS day", "url", "requests AS before"
    )
    top_urls = top_per_group(counts, ["day"], [F.desc("requests"), "url"], k)
    top_urls = materialize(
        top_urls.join(previous_counts, ["day", "url"], "left"), "leaders"
    )

    # A URL's rank is the number of URLs that sort at or before it. Counting those for the top `k`
    # takes one pass over the counts, whereas ranking every URL would require a full sort.
    comparison_counts = previous_counts.selectExpr(
        "day", "url AS rival", "before AS rival_before"
    )
    previous_ranks = (
        join_lookup(comparison_counts, top_urls, ["day"])
        .filter("rival_before > before OR (rival_before = before AND rival <= url)")
        .groupBy("day", "rank")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_urls.join(previous_ranks, ["day", "rank"], "left").drop("before")


def trending_paths(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top `k` rising and top `k` falling paths by change in requests.

    A week is compared with the previous calendar week, and only if both have requests.
    """
    week_epoch_day = F.unix_date("week")
    counts, weeks = materialize_with_metric(
        requests.select(utc_week("timestamp").alias("week"), url_path().alias("path"))
        .filter("week IS NOT NULL AND path <> ''")
        .groupBy("week", "path")
        .count(),
        "weekly-paths",
        F.collect_set(week_epoch_day),
    )
    stacked_counts = counts.selectExpr(
        "path",
        "stack(2, week, count, 0L, date_add(week, 7), 0L, count)"
        " AS (week, requests, previous_requests)",
    )
    changes = (
        stacked_counts.filter(
            week_epoch_day.isin([week for week in weeks if week - 7 in weeks])
        )
        .groupBy("week", "path")
        .agg(*measures.sum_columns("requests", "previous_requests"))
        .withColumn("growth", F.col("requests") - F.col("previous_requests"))
        .filter(F.col("growth") != 0)
        .withColumn("direction", F.when(F.col("growth") > 0, "up").otherwise("down"))
    )
    ranked = top_per_group(
        changes, ["week", "direction"], [F.abs("growth").desc(), "path"], k
    )
    return ranked.select(
        "week", "direction", "rank", "path", "requests", "previous_requests", "growth"
    )


def path_tree_traffic(requests: DataFrame) -> DataFrame:
    """Roll up requests, distinct paths, distinct hosts and bytes over each directory's subtree."""
    path_requests = requests.withColumn("path", url_path()).filter(
        F.col("url").startswith("/")
    )
    parent_dir = _directory_of("path").alias("folder")

    # Both branches reduce to the parent directory first, so fewer rows are exploded to ancestors.
    traffic = (
        path_requests.groupBy("path")
        .agg(measures.requests(), measures.bytes_sent())
        .groupBy(parent_dir)
        .agg(F.count("*").alias("paths"), *measures.sum_columns("requests", "bytes"))
        .withColumn("directory", F.explode(_ancestors("folder")))
        .groupBy("directory")
        .agg(*measures.sum_columns("requests", "paths", "bytes"))
    )
    host_counts = (
        path_requests.select(parent_dir, "ip")
        .distinct()
        .withColumn("directory", F.explode(_ancestors("folder")))
        .groupBy("directory")
        .agg(measures.hosts())
    )
    depth = F.regexp_count("directory", F.lit("/")).alias("depth")
    return traffic.join(host_counts, "directory").select(
        "directory", depth, "requests", "paths", "hosts", "bytes"
    )


def _directory_of(path: str) -> Column:
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def _ancestors(directory: str) -> Column:
    """Return a directory and its ancestors, e.g. `/a/b/` gives `/`, `/a/` and `/a/b/`."""
    return F.expr(f"""transform(
            sequence(1, regexp_count({directory}, '/')),
            depth -> concat(substring_index({directory}, '/', depth), '/')
        )""")
