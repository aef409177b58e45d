"""Sessionization: split each key's rows into sessions wherever inactivity exceeds a given gap.

Time is divided into buckets as wide as the gap. Rows that start in the same bucket must share a
session, so they are aggregated before the shuffle and the buckets are sessionized. Even a hot key
therefore contributes only one row per time bucket to its task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import sum_columns
from footfall.functions.times import seconds_between, time_bucket_index

_BUCKET_COLUMNS = ("slot", "slot_first", "slot_last", "session_start")


def sessionize_buckets(
    df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Sequence[Column] = (),
    start_col: str = "timestamp",
    end_col: str = "timestamp",
) -> DataFrame:
    """Return `measures` and `session_start` for each key and non-empty time bucket (`slot`).

    Each row spans `start_col` to `end_col`; rows with a null start are dropped. To find a row's
    session, join it to the result on the keys and `time_bucket_index(start_col, gap_seconds)`.
    """
    buckets = (
        df.filter(F.col(start_col).isNotNull())
        .groupBy(*keys, time_bucket_index(start_col, gap_seconds).alias("slot"))
        .agg(
            F.min(start_col).alias("slot_first"),
            F.max(end_col).alias("slot_last"),
            *measures
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    prev_end = F.max("slot_last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = seconds_between(prev_end, "slot_first") <= gap_seconds
    marked = buckets.withColumn(
        "session_start", F.when(within_gap, None).otherwise(buckets.slot_first)
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Sequence[Column] = (),
    start_col: str = "timestamp",
    end_col: str = "timestamp",
) -> DataFrame:
    """Return one row per session with the keys, `session_start`, `session_end` and `measures`.

    `measures` must be named, additive aggregates such as counts. Input rows may themselves be
    sessions, which are merged if they overlap or are at most `gap_seconds` apart.
    """
    buckets = sessionize_buckets(df, keys, gap_seconds, measures, start_col, end_col)
    measure_cols = [
        name for name in buckets.columns if name not in (*keys, *_BUCKET_COLUMNS)
    ]
    return buckets.groupBy(*keys, "session_start").agg(
        F.max("slot_last").alias("session_end"), *sum_columns(*measure_cols)
    )
