"""Time ranges covered by a batch, used to prune reads of stored rows."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, time_bucket_index
from footfall.operators.ranges import merge_into_ranges

_MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class TimeRanges:
    """A small set of ranges, in epoch seconds, that together cover all rows of a batch.

    A single range would be correct, but one outlier timestamp that is years off would then make a
    job scan its entire history.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, start_col: str, end_col: str) -> Self:
        """Build ranges covering every row's interval, excluding the largest gaps between days."""
        daily_bounds = df.groupBy(time_bucket_index(start_col, DAY)).agg(
            F.unix_seconds(F.min(start_col)), F.unix_seconds(F.max(end_col))
        )
        daily_ranges = ((start, end) for _, start, end in daily_bounds.collect())
        return cls(merge_into_ranges(daily_ranges, _MAX_TIME_RANGES))

    def touch(
        self, start_col: str, end_col: str, before: int = 0, after: int = 0
    ) -> Column:
        """Return a predicate for rows overlapping any range, padded by `before` and `after` seconds.

        The predicate can be pushed down to Parquet.
        """
        predicates = (
            f"{end_col} >= timestamp_seconds({start - before})"
            f" AND {start_col} <= timestamp_seconds({end + after})"
            for start, end in self.ranges
        )
        return reduce(or_, map(F.expr, predicates), F.lit(False))
