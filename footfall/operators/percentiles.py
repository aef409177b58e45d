"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import with_running_totals


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    *aggs: Column,
) -> DataFrame:
    """Return each group's non-null value count (`rows`) and a column such as `p50` per percent.

    Uses the nearest-rank method: a percentile is the smallest value with at least that percentage
    of rows at or below it. `aggs` are additional aggregates over the distinct values, each of which
    has a `count`. Null group keys are treated like any other.

    Spark's built-in exact percentile holds all values of a group in one task. This implementation
    counts each distinct value and locates the percentiles with a distributed running total.
    """
    counts = df.dropna(subset=[value_col]).groupBy(*group, value_col).count()
    cumulative = with_running_totals(
        counts, [value_col], {"place": F.col("count")}, group
    )

    def percentile_expr(percent: int) -> Column:
        meets_threshold = F.col("place") * 100 >= F.col("place_end") * percent
        return F.min(F.when(meets_threshold, F.col(value_col))).alias(f"p{percent}")

    row_count = F.sum("count").alias("rows")
    return cumulative.groupBy(*group).agg(
        row_count, *map(percentile_expr, percents), *aggs
    )
