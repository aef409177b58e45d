"""Top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with a one-based `rank`. Each task emits only its local top `k`."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a one-based `rank`.

    Spark also applies the row number limit before the shuffle (`WindowGroupLimit`, for `k` up to
    1000), so each task shuffles at most `k` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to `order`."""
    return top_per_group(df, group, order, 1).drop("rank")
