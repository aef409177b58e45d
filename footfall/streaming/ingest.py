"""Streaming ingestion of log lines into a stored request table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.ingest.loading import RequestTables
from footfall.streaming.job import StreamJob

_DEDUP_KEY = ["line_id", "line_digest"]


class LogIngest(StreamJob):
    """Parses lines into a request table partitioned by day, and quarantines invalid lines.

    Rows with the same `line_id` and text are deduplicated, however far apart they arrive. A
    watermark would evict old lines and unbounded state would grow with the whole log, so the query
    is stateless and looks up duplicates in the job's own tables, by ID and SHA-256 digest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables = RequestTables(
            self.store, "line_id bigint, line_digest binary", _DEDUP_KEY
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        digest = F.unhex(F.coalesce(F.sha2("raw_log", 256), F.lit("")))
        return lines.select("line_id", digest.alias("line_digest"), "server", "raw_log")

    def apply(self, changes: DataFrame) -> None:
        self._tables.append_unseen(changes, order=["server"])

    def read(self) -> DataFrame:
        return self._tables.requests().drop("line_digest")

    def quarantine(self) -> DataFrame:
        return self._tables.quarantine().drop("line_digest")
