"""Streaming aggregates over event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.times import HOUR, MINUTE, add_seconds, time_bucket_start
from footfall.operators.parsing import REQUEST_SCHEMA, parse_logs, parse_with_timestamp
from footfall.operators.ranking import top_per_group
from footfall.storage.store import AppendTable, KeyedTable
from footfall.storage.workspace import cached
from footfall.streaming.clock import ArrivalClock
from footfall.streaming.job import StreamJob
from footfall.streaming.periods import TimeRanges

_WINDOW = 5 * MINUTE


class WindowTraffic(StreamJob):
    """Aggregate on-time requests into request, error and byte totals per five-minute window.

    A request is on time if its timestamp is at most `max_delay` seconds before and `max_lead` after
    its arrival time. The rest go to `set_aside`. Lateness is evaluated per row, and each batch adds
    its counts to the stored windows, so the result does not depend on file size or order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: int = HOUR,
        max_lead: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self._max_lead = max_lead
        schema = "window_start timestamp, requests bigint, errors bigint, bytes bigint"
        self._table = KeyedTable(self.store, "windows", schema, key=["window_start"])
        schema = (
            f"line_id bigint, server string, received_at timestamp, {REQUEST_SCHEMA}"
        )
        self._set_aside = AppendTable(self.store, "set_aside", schema)
        self._clock = ArrivalClock(self.store)

    def changes(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, changes: DataFrame) -> None:
        self._clock.advance(changes)
        requests = parse_logs(changes, keep=["line_id", "server", "received_at"])
        self._set_aside.append(requests.filter(~self._is_on_time()))
        counts = (
            parse_with_timestamp(changes, keep=["received_at"])
            .filter(self._is_on_time())
            .groupBy(time_bucket_start("timestamp", _WINDOW).alias("window_start"))
            .agg(measures.requests(), measures.errors(), measures.bytes_sent())
        )
        with cached(counts):
            bounds = ("window_start", "window_start")
            stored = self.read().filter(TimeRanges.of(counts, *bounds).touch(*bounds))
            windows = stored.unionByName(counts).groupBy("window_start")
            self._table.upsert(
                windows.agg(*measures.sum_columns("requests", "errors", "bytes"))
            )

    def read(self) -> DataFrame:
        """Return all windows, including open ones."""
        return self._table.read()

    def closed(self) -> DataFrame:
        """Return finalized windows, which can no longer receive on-time requests."""
        closes_at = F.unix_seconds("window_start") + _WINDOW + self._max_delay
        return self.read().filter(closes_at <= F.lit(self._clock.reading()))

    def set_aside(self) -> DataFrame:
        """Return the requests that were not on time, with their ingestion metadata."""
        return self._set_aside.read()

    def _is_on_time(self) -> Column:
        return F.col("timestamp").isNotNull() & F.col("received_at").between(
            add_seconds("timestamp", -self._max_lead),
            add_seconds("timestamp", self._max_delay),
        )


class ErrorAlerts(StreamJob):
    """Alert on servers with a high 5xx rate in a 15-minute sliding window.

    An alert requires at least `min_errors` server errors and an error rate of at least `min_rate`.
    Late data updates the window and retracts the alert if the rate drops below the threshold. To
    support this, the state keeps one row per server and five-minute slide.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 3,
        min_rate: float = 0.25,
    ):
        super().__init__(spark, folder)
        self._min_errors = min_errors
        self._min_rate = min_rate
        schema = (
            "server string, window_start timestamp, requests bigint, server_errors bigint, "
            "error_rate double"
        )
        self._table = KeyedTable(
            self.store, "alerts", schema, key=["server", "window_start"]
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return (
            parse_with_timestamp(lines, keep=["server"])
            .groupBy("server", F.window("timestamp", "15 minutes", "5 minutes"))
            .agg(measures.requests(), measures.server_errors())
            .selectExpr(
                "*",
                "window.start AS window_start",
                "server_errors / requests AS error_rate",
            )
        )

    def apply(self, changes: DataFrame) -> None:
        # Error counts never decrease, so a window below the minimum has no alert to retract.
        candidates = changes.filter(F.col("server_errors") >= self._min_errors)
        self._table.upsert(candidates, delete_if=F.col("error_rate") < self._min_rate)

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyTopUrls(StreamJob):
    """Maintain the `k` most requested URLs per UTC hour, including late requests.

    The state holds a count per hour and URL. Counts never decrease, so an hour's ranking can be
    recomputed from its stored ranking and the counts updated by the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 5):
        super().__init__(spark, folder)
        self._k = k
        schema = "hour_start timestamp, rank int, url string, requests bigint"
        self._table = KeyedTable(
            self.store, "rankings", schema, key=["hour_start", "rank"]
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return (
            parse_with_timestamp(lines)
            .filter(F.col("url") != "")
            .groupBy(time_bucket_start("timestamp", HOUR).alias("hour_start"), "url")
            .agg(measures.requests())
        )

    def apply(self, changes: DataFrame) -> None:
        with cached(changes):
            stored = self.read().join(
                changes.select("hour_start").distinct(), "hour_start"
            )
            candidates = (
                stored.drop("rank")
                .unionByName(self._ranked(changes).drop("rank"))
                .groupBy("hour_start", "url")
                .agg(F.max("requests").alias("requests"))
            )
            self._table.upsert(self._ranked(candidates))

    def read(self) -> DataFrame:
        return self._table.read()

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["hour_start"], [F.desc("requests"), "url"], self._k
        )
