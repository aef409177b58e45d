"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.session import is_local_mode, settings
from footfall.storage.files import TemporaryFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a work directory under the shared directory. It is deleted on application exit."""
    return scratch_folder(spark, purpose).uri


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Like `create_work_folder`, but return a context manager that deletes the directory on exit."""
    return TemporaryFolder(spark, get_shared_folder(spark), f"footfall-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a Parquet table in a work directory and read it back.

    Use this for a result that is read several times. Unlike a checkpoint, the table supports column
    pruning and has accurate size statistics, so Spark broadcasts it in a join exactly when it is
    under the broadcast threshold.
    """
    return _write_and_read_back(rows, create_work_folder(rows.sparkSession, purpose))


def materialize_with_metric(
    rows: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate `metric` observed during the write."""
    return _store_with_metric(rows, metric, partial(materialize, purpose=purpose))


class IntermediateTables:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    A result read after exit must depend only on tables created by `materialize` or passed to `keep`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}
        self._latest: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Like `materialize`, but track the table for cleanup."""
        folder = scratch_folder(rows.sparkSession, purpose)
        stored_df = _write_and_read_back(rows, folder.uri)
        self._folders[stored_df] = folder
        return stored_df

    def store_and_measure(
        self, rows: DataFrame, purpose: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like `materialize_with_metric`, but track the table for cleanup."""
        return _store_with_metric(rows, metric, partial(self.store, purpose=purpose))

    def advance(
        self, rows: DataFrame, purpose: str, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Store an iteration's result and delete the previous one with the same `purpose`.

        `metric` defaults to the row count.
        """
        metric = F.count("*") if metric is None else metric
        stored_df, metric_value = self.store_and_measure(rows, purpose, metric)
        if purpose in self._latest:
            self.release(self._latest[purpose])
        self._latest[purpose] = stored_df
        return stored_df, metric_value

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a tracked table until the application exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tracked tables that no later step reads."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    # Once the table is written, its upstream shuffle files only waste executor disk space.
    with settings(spark, {_SHUFFLE_CLEANUP_CONFIG_KEY: "true"}):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _store_with_metric(
    rows: DataFrame, metric: Column, store_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Any]:
    observation = Observation()
    stored_df = store_fn(rows.observe(observation, metric.alias("value")))
    return stored_df, observation.get["value"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving partitioning and ordering."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
