"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.session import STATE_STORE_DEFAULTS, settings
from footfall.storage.store import Store


class StreamJob(ABC):
    """A streaming query together with the tables that it maintains.

    `folder` holds both the checkpoint and the tables. A job recreated with the same `folder`
    resumes where the previous run stopped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    @abstractmethod
    def changes(self, lines: DataFrame) -> DataFrame:
        """Build the streaming transformation. Aggregations emit only the groups that changed."""

    @abstractmethod
    def apply(self, changes: DataFrame) -> None:
        """Write one micro-batch of `changes` to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, lines: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query on `lines`, with a trigger such as `processingTime="1 minute"`.

        State is kept in RocksDB, unless the session already configures a state store.
        """
        spark = lines.sparkSession
        state_conf = {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        with settings(spark, state_conf):
            return (
                self.changes(lines)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._take_batch)
                .option("checkpointLocation", f"{self.store.folder}/checkpoints/main")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, lines: DataFrame) -> None:
        """Process all currently available lines, then stop."""
        query = self.start(lines, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take_batch(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id < self.store.finished_batches():
            # The job stopped after committing this batch to the store but before checkpointing it.
            # Spark still has to compute the batch to bring its state store up to date.
            changes.write.format("noop").mode("append").save()
        else:
            self.store.run_batch(batch_id, lambda: self.apply(changes))


def aggregate_with_new_flag(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, setting `is_new` in the first batch in which each group appears.

    In a streaming query, `current_timestamp` is the batch timestamp, even when a batch is replayed.
    Unlike `dropDuplicates`, an aggregation combines the rows of a hot key before the shuffle.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, is_new.alias("is_new"))
