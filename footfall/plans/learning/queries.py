"""Queries that train models on the input tables and print their metrics on held-out data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.learning import (
    bots,
    clusters,
    forecast,
    next_page,
    outliers,
    routes,
)
from footfall.plans.visits.navigation import extract_transitions
from footfall.sources.tables import (
    archived_requests,
    logged_requests,
    read_table,
    site_pages,
)
from footfall.storage.workspace import materialize

# The archive's last week is the test set for models with a time-based train/test split.
HELD_OUT_FROM = datetime(2026, 3, 16, tzinfo=UTC)


def bot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every host's bot probability with a classifier trained on labelled hosts."""
    labels = read_table(spark, data_dir, "host_labels")
    scored = bots.classify_bot_hosts(archived_requests(spark, data_dir), labels)
    print(f"On held-out hosts: {bots.evaluate_classifier(scored)}")
    return scored


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into five clusters by request behaviour."""
    return clusters.cluster_hosts_by_behaviour(archived_requests(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly traffic from earlier weeks and return it with the actual counts."""
    requests = archived_requests(spark, data_dir)
    week = materialize(
        forecast.forecast_hourly_traffic(requests, HELD_OUT_FROM.date()), "forecast"
    )
    print(
        f"Mean absolute error on the held-out week: {forecast.mean_absolute_error(week):.2f}"
    )
    return week


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three next pages for each page and evaluate on the held-out week."""
    transitions = extract_transitions(
        archived_requests(spark, data_dir), site_pages(spark, data_dir)
    )
    return next_page.predict_next_pages(transitions, HELD_OUT_FROM)


def unusual_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all visits by anomaly score, each with its top contributing feature."""
    return outliers.rank_anomalous_visits(archived_requests(spark, data_dir))


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's URL templates with their path and request counts."""
    return routes.url_template_mining(logged_requests(spark, data_dir))
