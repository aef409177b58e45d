"""Aggregate expressions shared across reports, aliased to their standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.statuses import is_error, is_server_error

_WORD_BASE = 1 << 32


def requests() -> Column:
    return F.count("*").alias("requests")


def hosts() -> Column:
    """Count distinct hosts exactly. Spark shuffles by group and host, so large groups cause no skew."""
    return F.count_distinct("ip").alias("hosts")


def errors() -> Column:
    return F.count_if(is_error()).alias("errors")


def server_errors() -> Column:
    return F.count_if(is_server_error()).alias("server_errors")


def bytes_sent() -> Column:
    return sum_of_sizes("size").alias("bytes")


def sum_of_sizes(size: str) -> Column:
    """Sum sizes without overflowing on outliers; 0 if there are no sizes. See `clamp_to_bigint`.

    The high and low 32 bits are summed separately, which is much faster than summing decimals.
    """
    high = F.expr(f"{size} div {_WORD_BASE}")
    low = F.col(size) % _WORD_BASE
    return clamp_to_bigint(
        sum_or_zero(high).cast("decimal(20)") * _WORD_BASE + sum_or_zero(low)
    )


def clamp_to_bigint(value: Column) -> Column:
    """Cast an integer value to bigint, clamping it to the signed 64-bit range."""
    return F.greatest(F.least(value, F.lit(2**63 - 1)), F.lit(-(2**63))).cast("bigint")


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy `condition`."""
    return F.count_if(condition) / F.count("*")


def sum_columns(*names: str) -> list[Column]:
    """Sum the given subtotal columns, preserving their names."""
    return [
        (sum_of_sizes if name == "bytes" else F.sum)(name).alias(name) for name in names
    ]


def argmax(value: Column | str, by: str) -> Column:
    """Return `value` from the row with the largest `by`, breaking ties by the smallest `value`."""
    return F.min_by(value, F.struct(F.negative(by), value))
