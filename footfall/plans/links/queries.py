"""Link reports on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.links import clicks, redirects
from footfall.sources.tables import SITE_HOST, access_log, archived_requests, site_pages


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the click graph."""
    return clicks.page_rank(_archived_clicks(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return clicks.click_depth(
        _archived_clicks(spark, data_dir), site_pages(spark, data_dir)
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains to their final targets and detect loops."""
    return redirects.redirect_chains(access_log(spark, data_dir))


def _archived_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = archived_requests(spark, data_dir)
    return clicks.build_click_graph(requests, site_pages(spark, data_dir), SITE_HOST)
