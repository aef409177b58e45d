"""Security reports on the input tables."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.security import abuse, logins, scanners
from footfall.plans.security.export import export_pseudonymized
from footfall.sources.tables import (
    SITE_HOST,
    access_log,
    archived_requests,
    logged_requests,
    read_timestamped_requests,
)
from footfall.storage.workspace import create_work_folder

# Config key for the pseudonymization secret. If unset, pseudonyms are stable only in this process.
SECRET_CONFIG_KEY = "spark.footfall.export.secret"
_PROCESS_SECRET = secrets.token_hex()


def scanner_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that probe for many missing paths in one day."""
    return scanners.scanner_hosts(read_timestamped_requests(spark, data_dir))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of hosts that probe for the same rare paths."""
    return scanners.scanner_groups(archived_requests(spark, data_dir))


def login_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of failed logins and whether the host then logged in successfully."""
    return logins.login_brute_force(archived_requests(spark, data_dir))


def host_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak request rate over a one-minute sliding window."""
    return abuse.host_rate_peaks(read_timestamped_requests(spark, data_dir))


def suspicious_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts whose request URLs match attack signatures."""
    return abuse.suspicious_requests(logged_requests(spark, data_dir))


def hotlinked_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external sites that hotlink this site's images."""
    return abuse.hotlinked_images(archived_requests(spark, data_dir), SITE_HOST)


def pseudonymized_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log with pseudonymized hosts for external analysts, and return it."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, _PROCESS_SECRET).encode()
    path = f"{create_work_folder(spark, 'export')}/requests"
    return export_pseudonymized(access_log(spark, data_dir), secret, path)
