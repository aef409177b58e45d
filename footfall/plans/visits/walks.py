"""Ordered page views per visit, with lag and lead columns from neighbouring views.

A page view is a GET request that delivered a site map page. Sessionization uses all requests, so
images and API calls keep a visit alive between pages. Views in the same second are ordered by path.
"""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.functions.statuses import is_delivered
from footfall.functions.times import seconds_between
from footfall.functions.urls import url_path
from footfall.operators.ordered import with_neighbours, with_range_block
from footfall.operators.skew import HotKeys, join_lookup
from footfall.plans.visits.sessions import (
    VISIT_KEY,
    VISIT_GAP,
    VISITOR_KEY,
    visit_slot,
    visit_slots,
)
from footfall.storage.workspace import materialize_with_metric

# Maximum number of requests from one visitor to sort in a single task.
REQUESTS_PER_TASK = 500_000
# Spark sizes partitions by compressed bytes. Visit rows compress so well that such a partition
# grows to gigabytes once sorted and paired, so size partitions by row count instead.
REQUESTS_PER_PARTITION = 150_000

Neighbours = Mapping[str, tuple[str, int]]

_ORDER_COLUMNS = ("timestamp", "path")


def walks(
    requests: DataFrame,
    site_pages: DataFrame,
    neighbours: Neighbours,
    merge_reloads: bool = False,
) -> DataFrame:
    """Return one row per visit, second and page, with its `views` count and `neighbours` columns.

    `neighbours` maps output names to (column, offset) pairs, as in `with_neighbours`. With
    `merge_reloads`, only rows that start a visit or follow a different page are kept.

    Most visitors need a single shuffle. A bot can generate a third of the log in one visit, so the
    views of hot visitors are split into equal-sized blocks to avoid skew.
    """

    def build_sequences(
        views: DataFrame, add_neighbours: Callable[[DataFrame, Neighbours], DataFrame]
    ) -> DataFrame:
        if merge_reloads:
            views = add_neighbours(views, {"previous": ("path", -1)}).filter(
                "previous IS DISTINCT FROM path"
            )
        return add_neighbours(views, neighbours).select(
            *VISIT_KEY, *_ORDER_COLUMNS, "views", *neighbours
        )

    def get_partition_count(row_count: int) -> int:
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        return max(ceil(row_count / REQUESTS_PER_PARTITION), parallelism)

    timestamped = requests.filter(F.col("timestamp").isNotNull())
    observation = Observation()
    total_requests = sum_or_zero("count")
    visitors = (
        timestamped.groupBy(*VISITOR_KEY)
        .count()
        .observe(observation, total_requests.alias("requests"))
    )
    hot_visitors = visitors.filter(F.col("count") > REQUESTS_PER_TASK)
    hot_visitors, hot_request_count = materialize_with_metric(
        hot_visitors, "busy-visitors", total_requests
    )
    partitions = get_partition_count(observation.get["requests"] - hot_request_count)
    events = _extract_page_events(timestamped, site_pages)
    if not hot_request_count:
        return build_sequences(
            _sessionize_by_visitor(events, partitions), _add_neighbours_in_visit
        )
    regular_events, hot_events = (
        join_lookup(events, hot_visitors, VISITOR_KEY, how) for how in ("anti", "semi")
    )
    hot_sequences = build_sequences(
        _sessionize_in_blocks(hot_events), _add_neighbours_across_blocks
    )
    return build_sequences(
        _sessionize_by_visitor(regular_events, partitions), _add_neighbours_in_visit
    ).unionByName(
        hot_sequences.repartition(
            get_partition_count(hot_request_count), *VISITOR_KEY, *_ORDER_COLUMNS
        )
    )


def _extract_page_events(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return each request's visitor key, timestamp and `path` (null unless it is a page view)."""
    is_view = (F.col("method") == "GET") & is_delivered()
    events = requests.select(
        *VISITOR_KEY, "timestamp", F.when(is_view, url_path()).alias("wanted")
    )
    pages = site_pages.selectExpr("path AS wanted", "path").distinct()
    return join_lookup(events, pages, ["wanted"], "left").drop("wanted")


def _count_views(events: DataFrame) -> DataFrame:
    return events.groupBy(*VISITOR_KEY, *_ORDER_COLUMNS).agg(
        F.count("*").alias("views")
    )


def _sessionize_by_visitor(events: DataFrame, partitions: int) -> DataFrame:
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy(*_ORDER_COLUMNS)
    is_same_visit = (
        seconds_between(F.lag("timestamp").over(visitor_window), "timestamp")
        <= VISIT_GAP
    )
    running_window = visitor_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _count_views(events.repartition(partitions, *VISITOR_KEY))
        .withColumn(
            "visit_start", F.when(is_same_visit, None).otherwise(F.col("timestamp"))
        )
        .withColumn("visit_start", F.max("visit_start").over(running_window))
        .filter("path IS NOT NULL")
    )


def _add_neighbours_in_visit(views: DataFrame, neighbours: Neighbours) -> DataFrame:
    visit_window = Window.partitionBy(*VISIT_KEY).orderBy(*_ORDER_COLUMNS)
    return views.withColumns(
        {
            name: F.lead(*lead_args).over(visit_window)
            for name, lead_args in neighbours.items()
        }
    )


def _sessionize_in_blocks(events: DataFrame) -> DataFrame:
    view_events = events.filter("path IS NOT NULL")
    hot_slots = HotKeys.of(
        view_events.select(*VISITOR_KEY, visit_slot()), [*VISITOR_KEY, "slot"]
    )
    slots = visit_slots(events).select(*VISIT_KEY, "slot")
    views = hot_slots.join(_count_views(view_events).select("*", visit_slot()), slots)
    return with_range_block(views, [*VISITOR_KEY, *_ORDER_COLUMNS], "block")


def _add_neighbours_across_blocks(
    views: DataFrame, neighbours: Neighbours
) -> DataFrame:
    return with_neighbours(views, VISIT_KEY, "block", _ORDER_COLUMNS, neighbours)
