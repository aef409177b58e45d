"""Aggregate tables that are updated incrementally from batches of new requests.

The caller numbers batches from 0. Merges are idempotent: a replayed batch is not counted twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import utc_day
from footfall.storage.store import KeyedTable, PartitionedTable, Store
from footfall.storage.workspace import materialize, materialize_with_metric

# Each row records the first and last batch that contributed to it.
_BATCH_HISTORY_SCHEMA = "first_batch bigint, last_batch bigint"


class DailyUrlRollup:
    """Requests, errors and bytes per UTC day and URL, stored in `folder` and partitioned by day.

    A batch rewrites only the partitions for which it has requests, however old they are.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        schema = f"day date, url string, requests bigint, errors bigint, bytes bigint, {_BATCH_HISTORY_SCHEMA}"
        self._table = PartitionedTable(
            self.store, "daily_urls", schema, partition_by="day"
        )

    def merge(self, requests: DataFrame, batch: int) -> None:
        self._table.publish()
        self.store.run_batch(
            batch, lambda: self._table.stage(self._new_days(requests, batch))
        )
        self._table.publish()

    def read(self) -> DataFrame:
        """Return the rollup with the last batch's `merge_action`: inserted, updated or kept."""
        merge_action = _last_batch_change_type(
            self.store, "inserted", "updated", "kept"
        )
        return _drop_batch_history(
            self._table.read().withColumn("merge_action", merge_action)
        )

    def _new_days(self, requests: DataFrame, batch: int) -> DataFrame:
        counts = (
            requests.filter("timestamp IS NOT NULL AND url <> ''")
            .groupBy(utc_day("timestamp").alias("day"), "url")
            .agg(
                measures.requests(),
                measures.errors(),
                measures.bytes_sent(),
                *_history(batch),
            )
        )
        if batch == 0:
            return counts
        epoch_day = F.unix_date("day")
        counts, affected_days = materialize_with_metric(
            counts, "daily-urls", F.collect_set(epoch_day)
        )
        return (
            self._table.read()
            .filter(epoch_day.isin(affected_days))
            .unionByName(counts)
            .groupBy("day", "url")
            .agg(
                *measures.sum_columns("requests", "errors", "bytes"),
                *_batch_history_aggregates(),
            )
        )


class HostProfiles:
    """Per-host traffic totals, first and last seen times and latest user agent, stored in `folder`.

    A batch upserts only the profiles of its own hosts and never rereads earlier requests.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        schema = (
            "ip string, requests bigint, bytes bigint, first_seen timestamp, last_seen timestamp, "
            f"last_user_agent string, {_BATCH_HISTORY_SCHEMA}"
        )
        self._table = KeyedTable(self.store, "host_profiles", schema, key=["ip"])

    def merge(self, requests: DataFrame, batch: int) -> None:
        self.store.run_batch(
            batch, lambda: self._table.upsert(self._changed(requests, batch))
        )

    def read(self) -> DataFrame:
        """Return the profiles with the last batch's `host_state`: new, returning or absent."""
        host_state = _last_batch_change_type(self.store, "new", "returning", "absent")
        return _drop_batch_history(
            self._table.read().withColumn("host_state", host_state)
        )

    def _changed(self, requests: DataFrame, batch: int) -> DataFrame:
        # Selecting the latest user agent requires a sort, so pre-aggregate by host and agent first.
        per_agent = requests.groupBy(
            "ip", F.col("user_agent").alias("last_user_agent")
        ).agg(
            measures.requests(),
            measures.bytes_sent(),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *_history(batch),
        )
        if batch == 0:
            return _merge_host_profiles(per_agent)
        batch_profiles = materialize(per_agent, "profiles")
        existing_profiles = self._table.read().join(
            batch_profiles.select("ip").distinct(), "ip", "semi"
        )
        return _merge_host_profiles(existing_profiles.unionByName(batch_profiles))


def _merge_host_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Merge partial profiles, taking the latest user agent by event time, not arrival order."""
    timestamped_agent = F.when(
        F.col("last_seen").isNotNull(), F.struct("last_seen", "last_user_agent")
    )
    return partial_profiles.groupBy("ip").agg(
        *measures.sum_columns("requests", "bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(timestamped_agent)["last_user_agent"].alias("last_user_agent"),
        *_batch_history_aggregates(),
    )


def _history(batch: int) -> list[Column]:
    return [
        F.lit(batch).cast("bigint").alias(name)
        for name in ("first_batch", "last_batch")
    ]


def _batch_history_aggregates() -> list[Column]:
    return [
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]


def _drop_batch_history(df: DataFrame) -> DataFrame:
    return df.drop("first_batch", "last_batch")


def _last_batch_change_type(
    store: Store, inserted_label: str, updated_label: str, unchanged_label: str
) -> Column:
    latest_batch = store.finished_batches() - 1
    return (
        F.when(F.col("first_batch") == latest_batch, inserted_label)
        .when(F.col("last_batch") == latest_batch, updated_label)
        .otherwise(unchanged_label)
    )
