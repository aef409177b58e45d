"""Generate event timestamps with random inter-arrival times, and synthetic logs that use them."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.draws import Draws
from footfall.functions.log_line import format_time
from footfall.operators.ordered import block_offsets, with_running_totals
from footfall.operators.parsing import format_logs
from footfall.plans.synthetic.requests import with_random_request
from footfall.sources.text import MAX_ORDERED_FILES, write_logs

DEFAULT_START = datetime(2026, 1, 1, tzinfo=UTC)
# Minimum and maximum request inter-arrival time, in milliseconds.
GAP_MS = (10, 1500)

_LINES_PER_FILE = 2_000_000


def assign_event_times(
    df: DataFrame,
    key: str,
    start: datetime = DEFAULT_START,
    seed: int = 0,
    zone: str = "UTC",
) -> DataFrame:
    """Add `gap_ms`, `timestamp` and `timestamp_str` columns. Values of `key` must be unique.

    Each timestamp is `start` plus the running total of gaps in key order, truncated to the second.
    `timestamp_str` is formatted with the UTC offset of `zone` at that instant.
    """
    with_elapsed = with_running_totals(
        _with_gap(df, key, seed), [key], {"elapsed": F.col("gap_ms")}
    )
    return _with_time(with_elapsed, start, zone)


def synthetic_log(
    spark: SparkSession,
    n: int = 1000,
    start: datetime = DEFAULT_START,
    seed: int = 0,
    zone: str = "UTC",
) -> DataFrame:
    """Generate `n` log lines as `id` and `raw_log`, in time order within and across partitions.

    Each task generates one block of consecutive IDs. It depends on the other blocks only for its
    starting time offset, so no log lines are shuffled.
    """
    gaps = _with_gap(_generate_partitioned_ids(spark, n), "id", seed)
    # Small enough to broadcast: one row per block, with at most MAX_ORDERED_FILES blocks.
    offsets = F.broadcast(block_offsets(gaps, "block", {"elapsed": F.col("gap_ms")}))
    cumulative_window = (
        Window.partitionBy("block")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_elapsed = gaps.join(offsets, "block").withColumn(
        "elapsed", F.col("elapsed_before") + F.sum("gap_ms").over(cumulative_window)
    )
    requests = with_random_request(_with_time(with_elapsed, start, zone), "id", seed)
    return format_logs(requests, keep=["id"])


def write_synthetic_log(
    spark: SparkSession,
    n: int,
    path: str,
    start: datetime = DEFAULT_START,
    seed: int = 0,
    zone: str = "UTC",
) -> DataFrame:
    """Write a synthetic log of `n` lines to `path`, overwriting existing output, and return it."""
    lines = synthetic_log(spark, n, start, seed, zone)
    write_logs(lines, path)
    return lines


def _generate_partitioned_ids(spark: SparkSession, n: int) -> DataFrame:
    """Generate `id` values from 0 to `n - 1`, with one contiguous `block` per partition."""
    target_partitions = max(
        math.ceil(n / _LINES_PER_FILE), spark.sparkContext.defaultParallelism
    )
    block_size = max(math.ceil(n / min(target_partitions, MAX_ORDERED_FILES)), 1)
    num_blocks = math.ceil(n / block_size)
    blocks = spark.range(0, num_blocks, numPartitions=max(num_blocks, 1)).toDF("block")
    first_id = F.col("block") * block_size
    last_id = F.least(first_id + block_size, F.lit(n)) - 1
    return blocks.withColumn("id", F.explode(F.sequence(first_id, last_id)))


def _with_gap(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn("gap_ms", Draws(key, seed).integer("gap", *GAP_MS).cast("int"))


def _with_time(df: DataFrame, start: datetime, zone: str) -> DataFrame:
    epoch_seconds = F.expr(f"({round(start.timestamp() * 1000)}L + elapsed) / 1000")
    with_timestamp = df.withColumn(
        "timestamp", F.timestamp_seconds(F.floor(epoch_seconds))
    )
    return with_timestamp.withColumn(
        "timestamp_str", format_time("timestamp", zone)
    ).drop("elapsed", "elapsed_end")
