"""Redirect resolution. Access logs do not record redirect targets, so they are inferred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import argmax
from footfall.functions.statuses import MOVED_PERMANENTLY
from footfall.functions.times import add_seconds, seconds_between
from footfall.functions.urls import url_path
from footfall.operators.deliveries import deduplicate_deliveries
from footfall.operators.graphs import resolve_chains
from footfall.operators.ordered import with_neighbours, with_range_block
from footfall.operators.parsing import parse_every_line
from footfall.operators.skew import join_lookup
from footfall.plans.visits.sessions import VISITOR_KEY
from footfall.storage.workspace import materialize


def infer_redirects(lines: DataFrame, max_delay: int = 2) -> DataFrame:
    """Infer the `source` and `target` of each permanent redirect that visitors followed.

    The visitor's next request after a 301 is a candidate target if it is for a different path and
    comes within `max_delay` seconds. The most frequent candidate is chosen. Redelivered lines are
    deduplicated.
    """
    deduped = deduplicate_deliveries(
        parse_every_line(lines, keep=["line_id", "received_at"])
    )
    requests = materialize(
        deduped.select(
            *VISITOR_KEY, "timestamp", "line_id", "status", url_path().alias("source")
        ),
        "requests",
    )
    is_redirect = F.col("status") == MOVED_PERMANENTLY

    # Only requests just after a 301 can be candidates, so filter to those seconds before sorting.
    timestamps = F.array(
        *(add_seconds("timestamp", delay) for delay in range(max_delay + 1))
    )
    join_keys = requests.filter(is_redirect).select(
        *VISITOR_KEY, F.explode(timestamps).alias("timestamp")
    )
    candidates = join_lookup(requests, join_keys.distinct(), join_keys.columns, "semi")

    # Use equal-sized blocks rather than time buckets: a spike can put any number of rows in a second.
    order = ["timestamp", "line_id"]
    transitions = with_neighbours(
        with_range_block(candidates, [*VISITOR_KEY, *order], "block"),
        VISITOR_KEY,
        "block",
        order,
        {"target": ("source", 1), "followed_at": ("timestamp", 1)},
    )
    return (
        transitions.filter(is_redirect & (F.col("target") != F.col("source")))
        .filter(seconds_between("timestamp", "followed_at") <= max_delay)
        .groupBy("source", "target")
        .count()
        .groupBy("source")
        .agg(argmax("target", by="count").alias("target"))
    )


def redirect_chains(lines: DataFrame) -> DataFrame:
    """Return each redirected path's next path, final path and hop count. `loops` flags cycles."""
    return resolve_chains(infer_redirects(lines)).selectExpr(
        "source AS path",
        "target AS next_path",
        "end AS final_path",
        "int(hops) AS hops",
        "hops IS NULL AS loops",
    )
