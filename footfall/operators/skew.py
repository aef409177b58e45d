"""Joins for skewed data, where one key may account for a large share of the rows.

`rows` is the large side, and `lookup` has one or a few rows per key. Inner, left, semi and anti
joins are supported. Identical rows always go to the same task, so pre-aggregate `rows` if it has
many duplicates.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from footfall.functions.measures import sum_or_zero
from footfall.storage.workspace import cached, materialize, materialize_with_metric

# Broadcast threshold for lookup tables, measured as their serialized JSON size.
BROADCAST_BYTES = 32 << 20

# Keys with at least HOT_ROWS rows are salted, most frequent first. Any key outside the top
# MOST_HOT_KEYS has under 0.01% of the rows and is joined without salting.
HOT_ROWS = 1024
MOST_HOT_KEYS = 10_000
# Salt buckets quadruple as the row count quadruples, so lookup replication stays relatively small.
MIN_SALT_BUCKETS = 16
MOST_LANES = 4096

# Keys are binned by row count per byte of lookup data, giving under a thousand bins at any scale.
_BINS_PER_DOUBLING = 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Materialize `lookup`, then use a broadcast join if it is small or a salted join otherwise.

    Hot keys are detected in `hot_in` if provided: a table with the same frequent keys as `rows`
    that is cheaper to scan.
    """
    size_expr = sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
    lookup, lookup_bytes = materialize_with_metric(lookup, "lookup", size_expr)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return HotKeys.of(rows if hot_in is None else hot_in, keys).join(rows, lookup, how)


def partial_broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    keys_in: DataFrame,
    counted: str | None = None,
) -> DataFrame:
    """Inner join to `lookup`, broadcasting its most frequent keys and shuffling only the rest.

    Key frequencies come from `keys_in`, which has the same keys as `rows` and is cheaper to scan.
    All three inputs are read more than once. No hot key is shuffled: a remaining key's share of the
    rows is at most roughly the share of the broadcast it would have occupied.

    If `keys_in` is already aggregated, `counted` names its row count column.
    """
    keys = list(keys)
    row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns)))
    if lookup.agg(sum_or_zero(row_bytes)).first()[0] <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys)

    row_count = F.sum(counted) if counted else F.count("*")
    with_counts = lookup.join(
        keys_in.groupBy(*keys).agg(row_count.alias("_rows")), keys
    )
    rows_per_byte = F.col("_rows") / F.sum(row_bytes).over(Window.partitionBy(*keys))
    bin_id = F.floor(F.log2(rows_per_byte) * _BINS_PER_DOUBLING)
    binned = materialize(
        with_counts.select(*lookup.columns, bin_id.alias("_grade")), "lookup"
    )
    bin_sizes = dict(
        sorted(binned.groupBy("_grade").agg(F.sum(row_bytes)).collect(), reverse=True)
    )
    # The hot lookup rows are broadcast twice: once for the inner join and once for the anti join.
    totals = zip(bin_sizes, accumulate(bin_sizes.values()))
    is_hot = F.col("_grade").isin(
        [bin_id for bin_id, total in totals if 2 * total <= BROADCAST_BYTES]
    )
    hot_df = F.broadcast(binned.filter(is_hot).drop("_grade"))
    cold_df = binned.filter(~is_hot).drop("_grade")
    return rows.join(hot_df, keys).unionByName(
        rows.join(hot_df, keys, "anti").join(cold_df, keys)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted. Detecting them requires an extra pass over `rows`."""
    return HotKeys.of(rows, keys).join(rows, lookup, how)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent join keys of a table.

    Keys are identified by hash. A rare key with a colliding hash is also salted, which is harmless.
    """

    types: dict[str, DataType]
    hashes_by_lanes: dict[int, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        counts = rows.groupBy(F.xxhash64(*columns).alias("hash")).count()
        hot = (
            counts.filter(F.col("count") >= HOT_ROWS)
            .orderBy(F.desc("count"))
            .limit(MOST_HOT_KEYS)
        )
        hashes_by_tier = defaultdict(list)
        for key_hash, count in hot.collect():
            hashes_by_tier[_num_salt_buckets(count)].append(key_hash)
        return cls(
            {name: rows.schema[name].dataType for name in columns}, dict(hashes_by_tier)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Salt the hot keys in `rows` and join, replicating their lookup rows per salt bucket."""
        return self._join_dealt(self._dealt(rows), lookup, how)

    @contextmanager
    def joining(
        self, rows: DataFrame
    ) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
        """Shuffle and cache `rows` once, and yield a function that joins them to any lookup."""
        keys = self._join_keys
        with cached(
            self._dealt(rows).repartition(*keys).sortWithinPartitions(*keys)
        ) as cached_df:
            yield partial(self._join_dealt, cached_df)

    @property
    def _join_keys(self) -> list[str]:
        return [*self.types, "_lane"] if self.hashes_by_lanes else list(self.types)

    def _lanes(self) -> Column:
        # Cast to the original key types, since equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in self.types.items())
        )
        tiers = (
            F.when(key_hash.isin(hashes), n)
            for n, hashes in self.hashes_by_lanes.items()
        )
        return F.coalesce(*tiers, F.lit(1))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        if not self.hashes_by_lanes:
            return rows
        # Salt with a row hash, which unlike a random number is deterministic across task retries.
        return rows.withColumn("_lane", F.pmod(F.hash("*"), self._lanes()))

    def _join_dealt(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if self.hashes_by_lanes:
            lookup = lookup.withColumn(
                "_lane", F.explode(F.sequence(F.lit(0), self._lanes() - 1))
            )
        return salted.join(lookup, self._join_keys, how).drop("_lane")


def _num_salt_buckets(rows: int) -> int:
    exponent = ((rows // HOT_ROWS).bit_length() - 1) // 2
    return min(MIN_SALT_BUCKETS * 4**exponent, MOST_LANES)
