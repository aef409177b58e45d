"""Aggregations over sliding time windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR


def with_sliding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    start: int,
    end: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add `aggregates` per key over a window from `start` to `end` seconds after each `timestamp`.

    Negative bounds look back. `df` should have one row per key and second. Each key is partitioned
    into time blocks, and rows near a boundary are replicated to the adjacent block that needs them,
    so window partition size depends on the block length rather than on traffic volume.
    """
    lookback, lookahead = min(start, 0), max(end, 0)
    block_seconds = max(HOUR, 10 * (lookahead - lookback))
    epoch_seconds = F.unix_seconds("timestamp")

    def block_id(offset: int = 0) -> Column:
        return F.floor((epoch_seconds - offset) / block_seconds)

    replicated = df.withColumn(
        "_block", F.explode(F.sequence(block_id(lookahead), block_id(lookback)))
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(epoch_seconds)
        .rangeBetween(start, end)
    )
    return (
        replicated.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        .filter(F.col("_block") == block_id())
        .drop("_block")
    )
