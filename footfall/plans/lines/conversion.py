"""Conversion of log files to a Parquet table of requests."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators.parsing import parse_logs, rejected_lines
from footfall.sources.text import read_logs


def convert_logs(
    spark: SparkSession, path: str, output: str, quarantine: str
) -> tuple[int, int]:
    """Parse the logs at `path`, writing requests to `output` and rejected lines to `quarantine`.

    Neither folder may already exist. Rejected lines include their source file name and a rejection
    reason. Returns the request count and the rejected line count.
    """
    lines = read_logs(spark, path, file_name="file_name")
    return _write_and_count(parse_logs(lines), output), _write_and_count(
        rejected_lines(lines), quarantine
    )


def _write_and_count(df: DataFrame, folder: str) -> int:
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    return observation.get["rows"]
