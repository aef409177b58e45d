"""Normalization of logs with mixed UTC offsets to a single time zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_line import format_time
from footfall.functions.times import hour_of_day, utc_day
from footfall.operators.parsing import parse_logs
from footfall.plans.summary.analysis import analyze_log
from footfall.sources.text import write_logs
from footfall.storage.workspace import materialize


def convert_to_local_time(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the valid lines with timestamps converted to `zone`, plus `local_day` and `local_hour`.

    The instant and the rest of the line are preserved. A line whose timestamp cannot be parsed or
    represented exactly in that zone is unchanged, with a null day and hour. Other columns pass
    through.
    """
    passthrough_columns = lines.drop("raw_log").columns
    requests = parse_logs(lines, keep=[*passthrough_columns, "raw_log"])
    localized = requests.withColumn("local_time", format_time("timestamp", zone))
    prefix = F.concat(F.substring_index("raw_log", " ", 3), F.lit(" ["))
    suffix = F.substr("raw_log", F.length(prefix) + F.length("timestamp_str") + 1)
    has_local_time = F.col("local_time").isNotNull()
    return localized.select(
        *passthrough_columns,
        F.when(has_local_time, utc_day(F.from_utc_timestamp("timestamp", zone))).alias(
            "local_day"
        ),
        F.when(has_local_time, hour_of_day("timestamp", zone)).alias("local_hour"),
        F.coalesce(F.concat(prefix, "local_time", suffix), "raw_log").alias("raw_log"),
    )


def localize_log(lines: DataFrame, path: str, zone: str = "UTC") -> DataFrame:
    """Write the `convert_to_local_time` output to `path`, partitioned by local day, and return it.

    Also analyses the written log, reporting hours in the same time zone.
    """
    localized = materialize(convert_to_local_time(lines, zone), "local-lines")
    write_logs(localized.hint("rebalance", "local_day"), path, split_by=["local_day"])
    analyze_log(lines.sparkSession, path, further=True, zone=zone)
    return localized
