"""Generate load-test data of the same size as the current log."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.synthetic import requests, timeline
from footfall.sources.tables import access_log
from footfall.storage.workspace import create_work_folder


def synthesize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one random request per log line."""
    return requests.synthesize_requests(spark, access_log(spark, data_dir).count())


def assign_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line ID a new timestamp from a running total of random gaps."""
    line_ids = access_log(spark, data_dir).select("line_id").distinct()
    return timeline.assign_event_times(line_ids, "line_id")


def synthetic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic log with the same line count as the input to text files, and return it."""
    path = f"{create_work_folder(spark, 'load-test')}/synthetic/logs"
    return timeline.write_synthetic_log(
        spark, access_log(spark, data_dir).count(), path
    )
