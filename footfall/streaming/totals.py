"""All-time aggregates. Late requests are always counted, so state is never evicted.

State grows with the number of distinct hosts or paths and is kept on disk. Each batch processes
only the keys it updates.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import NOT_FOUND, is_not_found, is_success
from footfall.functions.urls import url_path
from footfall.operators.parsing import parse_logs, parse_with_status
from footfall.storage.store import AppendTable, KeyedTable
from footfall.storage.workspace import cached, materialize
from footfall.streaming.job import StreamJob, aggregate_with_new_flag


class HostCounts(StreamJob):
    """Maintain the request `count`, total `bytes` and `last_seen` timestamp for each host."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "ip string, count bigint, bytes bigint, last_seen timestamp"
        self._table = KeyedTable(self.store, "hosts", schema, key=["ip"])

    def changes(self, lines: DataFrame) -> DataFrame:
        last_seen = F.max("timestamp").alias("last_seen")
        by_host = parse_logs(lines).groupBy("ip")
        return by_host.agg(
            F.count("*").alias("count"), measures.bytes_sent(), last_seen
        )

    def apply(self, changes: DataFrame) -> None:
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        return self._table.read()


class NewNotFound(StreamJob):
    """Track paths that return 404 now but never did in `archive`, a static table of requests.

    `worked_before` flags paths that succeeded in the archive, which suggests a broken release.
    Alongside the running counts, each path is appended to `announcements` once, when first seen.
    """

    def __init__(self, spark: SparkSession, folder: str, archive: DataFrame):
        super().__init__(spark, folder)
        schema = "path string, not_found bigint, first_received timestamp, worked_before boolean"
        self._table = KeyedTable(self.store, "paths", schema, key=["path"])
        self._announcements = AppendTable(self.store, "announcements", schema)
        self._archive = archive

    def changes(self, lines: DataFrame) -> DataFrame:
        not_found = parse_with_status(lines, NOT_FOUND, keep=["received_at"])
        return aggregate_with_new_flag(
            not_found.withColumn("path", url_path()),
            ["path"],
            F.count("*").alias("not_found"),
            F.min("received_at").alias("first_received"),
        )

    def apply(self, changes: DataFrame) -> None:
        with_history = changes.join(self._history, "path", "left").fillna(False)
        with cached(with_history.filter("NOT failed_before")) as paths:
            self._table.upsert(paths)
            self._announcements.append(paths.filter("is_new"))

    def read(self) -> DataFrame:
        return self._table.read()

    def announcements(self) -> DataFrame:
        return self._announcements.read()

    @cached_property
    def _history(self) -> DataFrame:
        """Per-path 404 and success flags from the archive, materialized once per run."""
        paths = self._archive.groupBy(url_path().alias("path")).agg(
            F.bool_or(is_not_found()).alias("failed_before"),
            F.bool_or(is_success()).alias("worked_before"),
        )
        return materialize(paths, "path-history")
