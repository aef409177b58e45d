"""Classify user agents into browser and bot families using a rule table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.text import ascii_lower
from footfall.functions.urls import url_path
from footfall.operators.lookups import join_contained_tokens
from footfall.operators.ranking import first_per_group
from footfall.operators.skew import join_lookup
from footfall.storage.workspace import materialize


def with_agent_family(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `family` and `is_bot` for each `user_agent`, or `Unknown` and false if no rule matches.

    A rule matches if its `token` is a substring of the user agent, ignoring ASCII case. The lowest
    `priority` takes precedence, then the lowest `rule_id`. Each distinct user agent is matched
    once, so `rows` is scanned twice.
    """
    agents = (
        rows.select("user_agent")
        .distinct()
        .withColumn("text", ascii_lower("user_agent"))
    )
    normalized_rules = rules.withColumn("token", ascii_lower("token"))
    matches = join_contained_tokens(agents, "text", normalized_rules, "token")
    best_matches = first_per_group(matches, ["user_agent"], ["priority", "rule_id"])
    family_lookup = best_matches.select("user_agent", "family", "is_bot")
    enriched = join_lookup(rows, family_lookup, ["user_agent"], "left")
    return enriched.fillna({"family": "Unknown", "is_bot": False})


def user_agent_families(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate requests, hosts, distinct user agents and bytes per browser or bot family."""
    usage = requests.groupBy("user_agent", "ip").agg(
        measures.requests(), measures.bytes_sent()
    )
    return (
        with_agent_family(materialize(usage, "agent-usage"), rules)
        .groupBy("family", "is_bot")
        .agg(
            *measures.sum_columns("requests"),
            measures.hosts(),
            F.count_distinct("user_agent").alias("agents"),
            *measures.sum_columns("bytes"),
        )
    )


def site_map_coverage(
    requests: DataFrame, site_pages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return bot and non-bot request counts and the last crawl time for every sitemap page."""
    usage = requests.groupBy("user_agent", url_path().alias("path")).agg(
        measures.requests(), F.max("timestamp").alias("last_seen")
    )
    is_bot = F.col("is_bot")
    request_count = F.col("requests")
    traffic = (
        with_agent_family(materialize(usage, "agent-usage"), rules)
        .groupBy("path")
        .agg(
            measures.sum_or_zero(F.when(is_bot, request_count)).alias("bot_requests"),
            measures.sum_or_zero(F.when(~is_bot, request_count)).alias(
                "other_requests"
            ),
            F.max(F.when(is_bot, F.col("last_seen"))).alias("last_crawled"),
        )
    )
    pages = site_pages.groupBy("path").agg(F.min("site_section").alias("site_section"))
    return pages.join(traffic, "path", "left").fillna(
        0, ["bot_requests", "other_requests"]
    )
