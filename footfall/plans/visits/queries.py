"""Entry points that run the visit reports on archived requests."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.visits import attribution, navigation, sessions
from footfall.sources.tables import SITE_HOST, archived_requests, site_pages


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and bytes per visit."""
    return sessions.visit_sessions(archived_requests(spark, data_dir))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits reaching each funnel step: product page, cart, then checkout."""
    return sessions.visit_funnel(archived_requests(spark, data_dir))


def checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute checkouts to the visitor's last external referrer in the preceding seven days."""
    return attribution.checkout_attribution(
        archived_requests(spark, data_dir), SITE_HOST
    )


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean time on page for each page."""
    requests = archived_requests(spark, data_dir)
    return navigation.entry_exit_pages(requests, site_pages(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within visits."""
    requests = archived_requests(spark, data_dir)
    return navigation.page_transitions(requests, site_pages(spark, data_dir))


def top_navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page sequences."""
    requests = archived_requests(spark, data_dir)
    return navigation.top_navigation_paths(requests, site_pages(spark, data_dir))


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages most often viewed shortly before or after each page."""
    requests = archived_requests(spark, data_dir)
    return navigation.pages_viewed_together(requests, site_pages(spark, data_dir))
