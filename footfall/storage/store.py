"""Parquet tables updated in batches with exactly-once semantics.

A job keeps its tables in one directory, its store. A batch first writes files that readers ignore,
then a small commit record that makes all its writes visible atomically. If the batch fails before
the commit, the retry overwrites its uncommitted files. If it is replayed after the commit, it is
skipped. A store supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.files import Location


class Store:
    """A job's storage directory and its commit log of batches, numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[_Table] = []
        self._finished = 0

    def finished_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        # Batch IDs are contiguous, so an exponential search avoids listing a huge directory.
        num_committed, step = self._finished, 1
        while step:
            if self._record(num_committed + step - 1).exists():
                num_committed = num_committed + step
                step = step * 2
            else:
                step //= 2
        self._finished = num_committed
        return num_committed

    def last_notes(self) -> dict[str, str]:
        """Return the metadata of the last committed batch."""
        num_committed = self.finished_batches()
        return (
            json.loads(self._record(num_committed - 1).read_text())
            if num_committed
            else {}
        )

    def run_batch(
        self, batch_id: int, write_fn: Callable[[], object], **metadata: str
    ) -> None:
        """Call `write_fn` and commit the batch with `metadata`, unless it is already committed."""
        next_batch_id = self.finished_batches()
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {batch_id} was offered to {self.folder} before batch {next_batch_id}"
            )
        if batch_id == next_batch_id:
            write_fn()
            self._record(batch_id).create_with_text(json.dumps(metadata))

    def superseded_folders(self) -> list[str]:
        """Return the directories that new reads no longer need and that cleanup may delete."""
        return [
            folder for table in self.tables for folder in table.superseded_folders()
        ]

    def _record(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self.folder}/batches/{batch_id:012d}")


class _Table:
    """Base class for a table with a schema and its own directory in a store."""

    def __init__(self, store: Store, name: str, schema: str):
        self._store = store
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._columns = self._fields.names
        self.path = f"{store.folder}/{name}"
        store.tables.append(self)

    def superseded_folders(self) -> list[str]:
        return []

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _empty(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._fields
        ]
        return self._store.spark.range(0).select(*null_cols).limit(0)

    def _scan(self, path: str, *extra_fields: str) -> DataFrame:
        return self._store.spark.read.schema(
            ", ".join([self._schema, *extra_fields])
        ).parquet(path)


class _CompactingTable(_Table):
    """A table that adds one directory per batch and compacts them to limit read amplification.

    Every 8th batch compacts the previous 7 into its own directory, every 64th the previous 63, and
    so on. Both the directories per read and the rewrites per row therefore grow logarithmically
    with the number of batches. Committed directories are immutable.
    """

    FAN_IN = 8

    def superseded_folders(self) -> list[str]:
        active_ids = self._in_use()
        num_committed = self._store.finished_batches()
        return [
            self._folder(batch_id)
            for batch_id in range(num_committed)
            if batch_id not in active_ids
        ]

    def _in_use(self) -> list[int]:
        return self._covering(0, self._store.finished_batches())

    def _first_folded_into(self, batch_id: int) -> int:
        span = 1
        while (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return batch_id + 1 - span

    def _covering(self, start: int, stop: int) -> list[int]:
        """Return the batch IDs whose directories hold all changes in `[start, stop)`, oldest first."""
        batch_ids = []
        while stop > start:
            batch_ids.insert(0, stop - 1)
            stop = self._first_folded_into(stop - 1)
        return batch_ids


class AppendTable(_CompactingTable):
    """An append-only table. Each batch directory is partitioned by the `partition_by` columns.

    The `index` columns are also written to separate sorted files for cheap range lookups.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        index: Sequence[str] = (),
    ):
        super().__init__(store, name, schema)
        self._partition_by = partition_by
        self._index = index

    def append(
        self,
        df: DataFrame,
        still_needed: Callable[[DataFrame], DataFrame] = lambda df: df,
        balanced: bool = False,
    ) -> DataFrame:
        """Write the rows of the current batch and return the contents of its directory.

        During compaction, `still_needed` selects the older rows to retain. Set `balanced` if `df`
        is already evenly partitioned, as after an aggregation, to rebalance only when compacting.
        """
        batch_id = self._store.finished_batches()
        df = df.select(*self._columns)
        if ids_to_compact := self._covering(
            self._first_folded_into(batch_id), batch_id
        ):
            df = df.unionByName(still_needed(self._read(ids_to_compact, "rows")))
        balanced_df = (
            df
            if balanced and not ids_to_compact
            else df.hint("rebalance", *self._partition_by)
        )
        writer = balanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self._partition_by).parquet(
            f"{self._folder(batch_id)}/rows"
        )
        written_df = self._read([batch_id], "rows")
        if self._index:
            index_df = written_df.select(*self._index).sortWithinPartitions(
                *self._index
            )
            index_df.write.mode("overwrite").parquet(f"{self._folder(batch_id)}/index")
        return written_df

    def read(self) -> DataFrame:
        return self._read(self._in_use(), "rows")

    def read_index(self) -> DataFrame:
        return self._read(self._in_use(), "index").select(*self._index)

    def _read(self, batch_ids: list[int], subdir: str) -> DataFrame:
        scans = [
            self._scan(f"{self._folder(batch_id)}/{subdir}") for batch_id in batch_ids
        ]
        return reduce(DataFrame.unionByName, scans or [self._empty()]).select(
            *self._columns
        )


class SnapshotTable(_Table):
    """A small table that is fully rewritten by every batch."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the snapshot for the current batch and return it."""
        folder = self._folder(self._store.finished_batches())
        df.write.mode("overwrite").parquet(folder)
        return self._scan(folder)

    def read(self) -> DataFrame:
        num_committed = self._store.finished_batches()
        return (
            self._scan(self._folder(num_committed - 1))
            if num_committed
            else self._empty()
        )

    def superseded_folders(self) -> list[str]:
        return [
            self._folder(batch_id)
            for batch_id in range(self._store.finished_batches() - 1)
        ]


class KeyedTable(_CompactingTable):
    """A merge-on-read table with one row per key, for updates spread across the key space.

    A batch writes only the changed rows, and readers take the latest row for each key.
    """

    def __init__(self, store: Store, name: str, schema: str, key: Sequence[str]):
        super().__init__(store, name, schema)
        self._key = key

    def upsert(self, df: DataFrame, delete_if: Column | None = None) -> None:
        """Write the changes of the current batch. `df` must have at most one row per key."""
        batch_id = self._store.finished_batches()
        is_deleted = F.lit(False) if delete_if is None else delete_if
        changes = df.select(*self._columns, is_deleted.alias("deleted"))
        start = self._first_folded_into(batch_id)
        compacted_df = self._newest(
            [*map(self._changes_in, self._covering(start, batch_id)), changes]
        )
        # Tombstones are needed only while an older directory may still contain the row.
        output_df = compacted_df if start else compacted_df.filter("NOT deleted")
        output_df.sortWithinPartitions(*self._key).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the key-sorted files."""
        batch_ids = self._in_use()
        if not batch_ids:
            return self._empty()
        latest_df = self._newest([self._changes_in(batch_id) for batch_id in batch_ids])
        return latest_df.filter("NOT deleted").select(*self._columns)

    def _changes_in(self, batch_id: int) -> DataFrame:
        return self._scan(self._folder(batch_id), "deleted boolean")

    def _newest(self, versions: list[DataFrame]) -> DataFrame:
        if len(versions) == 1:
            return versions[0]
        versioned_dfs = (
            df.withColumn("version", F.lit(i)) for i, df in enumerate(versions)
        )
        value_cols = [name for name in versions[0].columns if name not in self._key]
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self._key)
            .agg(*(F.max_by(name, "version").alias(name) for name in value_cols))
        )


class PartitionedTable(_Table):
    """A standard partitioned Parquet table in which a batch overwrites whole partitions.

    Dynamic partition overwrite is not atomic, and a failure partway would leave a mix of old and
    new data from which the batch cannot be recomputed. A batch therefore only stages the new
    partitions, and `publish` copies them in afterwards, which is safe to retry.
    """

    def __init__(self, store: Store, name: str, schema: str, partition_by: str):
        super().__init__(store, name, schema)
        self._partition_by = partition_by
        self._staged = f"{self.path}-staged"

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage and return the full new contents of the partitions that the batch changes."""
        balanced_df = df.select(*self._columns).hint("rebalance", self._partition_by)
        balanced_df.write.mode("overwrite").parquet(self._staged)
        return self._scan(self._staged)

    def publish(self) -> None:
        """Publish the partitions staged by the last committed batch, unless already published.

        Call this after each batch, and also before it in case the previous run was interrupted.
        """
        num_committed = self._store.finished_batches()
        publish_marker = Location(
            self._store.spark, f"{self.path}/_published/{num_committed - 1}"
        )
        if not num_committed or publish_marker.exists():
            return
        self._swap_in(self._scan(self._staged))
        publish_marker.create_with_text("")

    def read(self) -> DataFrame:
        if not Location(self._store.spark, self.path).exists():
            return self._empty()
        return self._scan(self.path).select(*self._columns)

    def _swap_in(self, staged_df: DataFrame) -> None:
        writer = staged_df.write.partitionBy(self._partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
