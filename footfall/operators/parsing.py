"""Convert between raw log lines and typed requests, in both batch and streaming queries.

`lines` is any DataFrame with the text of a log line in `raw_log`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import log_line

_REQUEST_TYPES = {
    "ip": "string",
    "timestamp_str": "string",
    "method": "string",
    "url": "string",
    "protocol": "string",
    "referrer": "string",
    "user_agent": "string",
    "status": "int",
    "size": "bigint",
    "timestamp": "timestamp",
}
REQUEST_COLUMNS = tuple(_REQUEST_TYPES)
REQUEST_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _REQUEST_TYPES.items())


def extract_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and nine string fields per line, all empty for an invalid line."""
    fields = _pushdown_barrier(log_line.split_line(F.col("raw_log")))
    return lines.select(*keep, fields.alias("fields")).selectExpr(
        *keep,
        *(
            f"fields[{index}] AS {name}"
            for index, name in enumerate(log_line.TEXT_FIELDS)
        ),
    )


def parse_every_line(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all lines, returning `keep`, a `valid` flag and request columns populated if valid."""
    typed_columns = {
        "valid": F.col("ip") != "",
        "status": log_line.parse_status_code(F.col("status_str")),
        "size": log_line.response_size(F.col("size_str")),
        "timestamp": log_line.request_time(F.nullif("timestamp_str", F.lit(""))),
    }
    return (
        extract_fields(lines, keep)
        .withColumns(typed_columns)
        .select(*keep, "valid", *REQUEST_COLUMNS)
    )


def parse_logs(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid lines, returning the `keep` columns followed by the request columns.

    Text fields are preserved verbatim. An unparseable size or timestamp becomes null, and the
    request is retained.
    """
    return parse_every_line(lines, keep).filter("valid").drop("valid")


def parse_with_timestamp(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return `parse_logs` rows with a non-null timestamp, parsed once regardless of filters."""
    requests = parse_logs(lines, keep).withColumn(
        "timestamp", _pushdown_barrier(F.col("timestamp"))
    )
    return requests.filter(F.col("timestamp").isNotNull())


def parse_with_status(
    lines: DataFrame, status: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `parse_logs` rows with `status`. A prefilter avoids parsing most other lines."""
    candidates = lines.filter(log_line.may_have_status(F.col("raw_log"), status))
    return parse_logs(candidates, keep).filter(F.col("status") == status)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that `parse_logs` accepts, unchanged."""
    return lines.filter(log_line.is_valid_line(F.col("raw_log")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that `parse_logs` drops, unchanged except for an added `reason`."""
    invalid = lines.filter(~log_line.is_valid_line(F.col("raw_log")))
    return invalid.withColumn("reason", rejection_reason())


def rejection_reason() -> Column:
    """Classify why the invalid line in `raw_log` was rejected.

    `common_format` indicates a server configured to log without referrer and user agent.
    """
    line = F.col("raw_log")
    return (
        F.when(line.isNull(), "missing")
        .when(line.rlike(r"\A\s*\z"), "blank")
        .when(
            log_line.is_valid_line(F.concat(line, F.lit(' "-" "-"'))), "common_format"
        )
        .otherwise("malformed")
    )


def format_logs(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format requests as log lines in `raw_log`, retaining the `keep` columns."""
    return requests.select(*keep, log_line.format_line().alias("raw_log"))


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator to prevent predicate pushdown.

    Spark inlines a projected column's expression into filters on that column, re-evaluating it for
    every condition. Filters on a generator's output are not pushed below it.
    """
    return F.explode(F.array(expr))
