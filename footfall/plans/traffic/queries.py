"""Entry points that run the traffic reports on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.traffic import (
    agents,
    audience,
    load,
    popularity,
    query_strings,
    responses,
    shared_cache,
)
from footfall.sources.tables import (
    SITE_HOST,
    SITE_ZONE,
    archived_requests,
    logged_requests,
    read_timestamped_requests,
    read_table,
)


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics, including seven-day active hosts and week-over-week change."""
    return load.daily_traffic(archived_requests(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day, method and status class, with all subtotals."""
    return load.traffic_cube(archived_requests(spark, data_dir))


def local_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load by weekday and hour in the site's time zone."""
    return load.local_week_profile(
        read_timestamped_requests(spark, data_dir), SITE_ZONE
    )


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak requests per second and minute, and 95th-percentile bandwidth."""
    return load.peak_load(archived_requests(spark, data_dir))


def daily_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most requested URLs with their previous-day rank."""
    return popularity.daily_top_urls(archived_requests(spark, data_dir))


def trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths with the largest week-over-week increases and decreases in requests."""
    return popularity.trending_paths(archived_requests(spark, data_dir))


def path_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic for each directory of the site, including its subdirectories."""
    return popularity.path_tree_traffic(archived_requests(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per status."""
    return responses.response_size_percentiles(archived_requests(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and the bytes saved by 304 responses per file type."""
    return responses.cache_savings(archived_requests(spark, data_dir))


def cache_lifetime_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily shared cache hits with TTLs of one minute, one hour and one day."""
    return shared_cache.cache_lifetime_hits(archived_requests(spark, data_dir))


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of query string parameters and their values."""
    return query_strings.query_parameter_usage(archived_requests(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and hosts per site search term."""
    return query_strings.site_search_terms(archived_requests(spark, data_dir))


def host_bandwidth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by bytes, with their cumulative share of the total."""
    return audience.host_bandwidth_ranking(logged_requests(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host retention by weekly cohort."""
    return audience.host_retention(archived_requests(spark, data_dir))


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by referrer host, classified as direct, internal, external or unknown."""
    return audience.referrer_sources(logged_requests(spark, data_dir), SITE_HOST)


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by network provider."""
    ip_ranges = read_table(spark, data_dir, "ip_ranges")
    return audience.network_traffic(logged_requests(spark, data_dir), ip_ranges)


def sample_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests from a deterministic 10 percent sample of hosts."""
    return audience.sample_hosts(logged_requests(spark, data_dir))


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by browser and bot family."""
    rules = read_table(spark, data_dir, "agent_rules")
    return agents.user_agent_families(logged_requests(spark, data_dir), rules)


def site_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site map page is requested by humans and by bots."""
    return agents.site_map_coverage(
        archived_requests(spark, data_dir),
        read_table(spark, data_dir, "site_pages"),
        read_table(spark, data_dir, "agent_rules"),
    )
