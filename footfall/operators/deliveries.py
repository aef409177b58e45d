"""Deduplication and batching of collected log lines. A redelivered line keeps its `line_id`."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import first_per_group

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def deduplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Keep the earliest received row for each `line_id`."""
    return first_per_group(lines, ["line_id"], ["received_at"])


def arrival_cutoffs(df: DataFrame, time_col: str, parts: int) -> list[datetime]:
    """Split the range of `time_col` into `parts` equal intervals and return their end times.

    Backfills use these cutoffs to replay history in the batches the scheduled job would have seen.
    """
    first, last = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if first is None:
        return []
    cutoffs = (first + (last - first) * part // parts for part in range(1, parts + 1))
    return [_EPOCH + timedelta(microseconds=cutoff) for cutoff in cutoffs]


def split_by_arrival(df: DataFrame, time_col: str, parts: int) -> Iterator[DataFrame]:
    """Yield the rows that arrived in each `arrival_cutoffs` interval, oldest first."""
    remaining = df
    for cutoff in arrival_cutoffs(df, time_col, parts):
        yield remaining.filter(F.col(time_col) <= cutoff)
        remaining = df.filter(F.col(time_col) > cutoff)
