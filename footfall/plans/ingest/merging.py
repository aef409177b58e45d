"""Merge logs from multiple servers into a single chronological log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.deliveries import deduplicate_deliveries
from footfall.operators.ordered import sort_and_number
from footfall.operators.parsing import parse_every_line
from footfall.sources.text import MAX_ORDERED_FILES, write_logs


def merge_server_logs(lines: DataFrame, path: str) -> DataFrame:
    """Write the valid, deduplicated lines to files at `path` whose names sort chronologically.

    Lines are sorted by timestamp, regardless of their server's UTC offset, then by `line_id`.
    Unparseable timestamps sort last. If there are more files than Spark can name in order, they are
    split into numbered subfolders. Returns `position`, `line_id` and `raw_log`.
    """
    # Parsing before the first shuffle keeps it out of the stage that the sort reads twice.
    parsed = parse_every_line(lines, keep=["line_id", "received_at", "raw_log"])
    valid_lines = (
        deduplicate_deliveries(parsed)
        .filter("valid")
        .select("timestamp", "line_id", "raw_log")
    )
    sort_keys = [F.asc_nulls_last("timestamp"), "line_id"]
    sorted_lines, numbered_lines = sort_and_number(valid_lines, sort_keys)
    if sorted_lines.rdd.getNumPartitions() <= MAX_ORDERED_FILES:
        write_logs(sorted_lines, path)
    else:
        subfolder = F.format_string(
            "%05d", F.floor(F.spark_partition_id() / MAX_ORDERED_FILES)
        )
        lines_with_subfolder = sorted_lines.withColumn(
            "series", subfolder
        ).sortWithinPartitions("series", *sort_keys)
        write_logs(lines_with_subfolder, path, split_by=["series"])
    return numbered_lines.drop("timestamp")
