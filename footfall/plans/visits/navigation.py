"""Reports on the order in which pages are viewed within visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import seconds_between
from footfall.operators.ranking import top, top_per_group
from footfall.operators.skew import salted_join
from footfall.plans.visits.sessions import VISIT_KEY
from footfall.plans.visits.walks import walks
from footfall.storage.workspace import materialize


def extract_transitions(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return `from_path`, `to_path` and the arrival time of each transition to a different page."""
    views = walks(requests, site_pages, {"from_path": ("path", -1)})
    transitions = views.filter("from_path <> path")
    return transitions.selectExpr("from_path", "path AS to_path", "timestamp")


def entry_exit_pages(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean time on page for each page.

    A bounce is a visit with a single page view. The last view of a visit has no duration.
    """
    neighbours = {"previous_time": ("timestamp", -1), "next_time": ("timestamp", 1)}
    views = walks(requests, site_pages, neighbours)
    is_entry = F.col("previous_time").isNull()
    is_exit = F.col("next_time").isNull()
    total_seconds = measures.sum_or_zero(seconds_between("timestamp", "next_time"))
    return views.groupBy("path").agg(
        *measures.sum_columns("views"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit & (F.col("views") == 1)).alias("bounces"),
        F.try_divide(total_seconds, F.sum("views") - F.count_if(is_exit)).alias(
            "mean_seconds"
        ),
    )


def page_transitions(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Count transitions per page pair, with their `share` of the source page's transitions."""
    grouped = extract_transitions(requests, site_pages).groupBy("from_path", "to_path")
    counts = materialize(grouped.agg(F.count("*").alias("moves")), "transitions")
    # The home page leads to almost every page, so it is a hot key. Unlike a window, a join can be
    # salted to handle the skew.
    outgoing_totals = counts.groupBy("from_path").agg(F.sum("moves").alias("leaving"))
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return salted_join(counts, outgoing_totals, ["from_path"]).select(
        *counts.columns, share
    )


def top_navigation_paths(
    requests: DataFrame, site_pages: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top `k` sequences of three consecutive pages by visit count, merging reloads."""
    path_cols = ["first_path", "second_path", "third_path"]
    next_pages = {"second_path": ("path", 1), "third_path": ("path", 2)}
    views = walks(requests, site_pages, next_pages, merge_reloads=True)
    counts = (
        views.withColumnRenamed("path", "first_path")
        .filter(F.col("third_path").isNotNull())
        .groupBy(*path_cols)
        .agg(F.count_distinct(*VISIT_KEY).alias("visits"))
    )
    return top(counts, [F.desc("visits"), *path_cols], k).select(
        "rank", *path_cols, "visits"
    )


def pages_viewed_together(
    requests: DataFrame,
    site_pages: DataFrame,
    max_distance: int = 5,
    k: int = 5,
    min_visits: int = 2,
) -> DataFrame:
    """Return each page's top `k` co-viewed pages within `max_distance` steps, by visit count.

    `together` is that visit count, and `share` is its fraction of all visits to the page.
    """
    next_pages = {
        f"ahead_{distance}": ("path", distance)
        for distance in range(1, max_distance + 1)
    }
    views = walks(requests, site_pages, next_pages, merge_reloads=True)
    # Also pair each page with itself to count its total visits in the same pass.
    pairs = (
        views.withColumn("near", F.explode(F.array("path", *next_pages)))
        .filter(F.col("near").isNotNull())
        .groupBy(
            F.least("path", "near").alias("one"),
            F.greatest("path", "near").alias("two"),
        )
        .agg(F.count_distinct(*VISIT_KEY).alias("together"))
        .filter(F.col("together") >= min_visits)
    )
    symmetric_pairs = pairs.selectExpr(
        "explode(array_distinct(array(one, two))) AS path", "one", "two", "together"
    ).selectExpr("path", "if(path = one, two, one) AS other_path", "together")

    self_first_order = [
        F.col("path") != F.col("other_path"),
        F.desc("together"),
        "other_path",
    ]
    total_visits = F.max("together").over(Window.partitionBy("path"))
    return (
        top_per_group(symmetric_pairs, ["path"], self_first_order, k + 1)
        .withColumns(
            {"share": F.col("together") / total_visits, "rank": F.col("rank") - 1}
        )
        .filter(F.col("rank") > 0)
        .select("path", "rank", "other_path", "together", "share")
    )
