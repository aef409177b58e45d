"""Range predicates that cover a batch's values, for Parquet data skipping."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values are grouped into log-scale cells that widen by about 1% each, moving away from the median.
# About 8,000 cells cover the full 64-bit range.
_CELLS_PER_DOUBLING = 64
# Values are pre-aggregated to one span per 1,024 integers, far finer than a skippable Parquet page.
_SPAN_BITS = 10


def merge_into_ranges(
    spans: Iterable[tuple[int, int]], most: int
) -> tuple[tuple[int, int], ...]:
    """Merge spans into no more than `most` ranges, splitting at the largest gaps."""
    spans = sorted(spans)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: most - 1], len(spans)})
    groups = (spans[start:stop] for start, stop in pairwise(split_points))
    return tuple((group[0][0], max(last for _, last in group)) for group in groups)


def build_range_filter(df: DataFrame, column: str, most: int = 32) -> Column:
    """Build a predicate that matches every integer in `column` but skips the gaps to outliers."""
    spans = df.groupBy(F.shiftright(column, _SPAN_BITS)).agg(
        F.min(column).alias("first"), F.max(column).alias("last")
    )
    # The median and the cells use the same span columns, so they share one scan of `df`.
    midpoint = (F.col("first").cast("decimal(20)") + F.col("last")) / 2
    median = spans.agg(F.percentile_approx(midpoint, 0.5, 100)).scalar()
    with_distance = spans.withColumn("distance", midpoint - median)
    cell = F.signum("distance") * F.floor(
        F.log2(F.abs("distance") + 1) * _CELLS_PER_DOUBLING
    )
    cells = (
        with_distance.groupBy(cell)
        .agg(F.min("first"), F.max("last"))
        .dropna()
        .collect()
    )
    ranges = merge_into_ranges(((first, last) for _, first, last in cells), most)
    return reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )
