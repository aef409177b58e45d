"""Click graph between the pages in the site map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import is_delivered
from footfall.functions.urls import referrer_host, referrer_path, url_path
from footfall.operators import graphs
from footfall.operators.skew import HotKeys
from footfall.storage.workspace import materialize


def build_click_graph(
    requests: DataFrame, site_pages: DataFrame, site_host: str
) -> DataFrame:
    """Return edges from referrer (`source`) to page (`target`), with the view count as `weight`."""
    clicks = materialize(
        requests.filter(
            (F.col("method") == "GET") & is_delivered() & (referrer_host() == site_host)
        )
        .groupBy(referrer_path().alias("source"), url_path().alias("target"))
        .agg(F.count("*").alias("weight"))
        .filter("source <> target"),
        "clicks",
    )
    pages = site_pages.select("path").distinct()
    edges = clicks
    for endpoint in ("source", "target"):
        edges = HotKeys.of(clicks, [endpoint]).join(edges, pages.toDF(endpoint), "semi")
    return edges.select("source", "target", "weight")


def page_rank(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return inbound clicks and PageRank (summing to 1) per page of a `build_click_graph` result."""
    scores = graphs.page_rank(clicks, iterations, damping)
    return scores.selectExpr("node AS path", "weight_in AS clicks_in", "score")


def click_depth(
    clicks: DataFrame, site_pages: DataFrame, home_path: str = "/"
) -> DataFrame:
    """Return each site page's shortest-path distance from `home_path` and its predecessor.

    Both are null for unreachable pages.
    """
    pages = site_pages.selectExpr("path AS node").distinct()
    reachable = graphs.shortest_paths(clicks, pages.filter(F.col("node") == home_path))
    return pages.join(reachable, "node", "left").selectExpr(
        "node AS path", "depth", "via AS via_path"
    )
