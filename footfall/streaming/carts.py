"""Detect visitors who add to their cart but do not check out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.log_line import may_match_request
from footfall.functions.statuses import is_success
from footfall.functions.times import HOUR
from footfall.functions.urls import url_path
from footfall.operators.parsing import parse_with_timestamp
from footfall.operators.sliding import with_sliding_aggregates
from footfall.plans.visits.sessions import VISITOR_KEY
from footfall.storage.store import AppendTable, KeyedTable
from footfall.storage.workspace import cached
from footfall.streaming.clock import ArrivalClock
from footfall.streaming.job import StreamJob
from footfall.streaming.periods import TimeRanges

_TIME_RANGE_COLUMNS = ("timestamp", "timestamp")


class AbandonedCarts(StreamJob):
    """Tracks cart additions not followed by another addition or a checkout in `timeout` seconds.

    Both events are successful POST requests, and a checkout in the same second counts. An addition
    is reported once the latest arrival time across all visitors reaches its deadline. All events
    are stored, so arbitrarily late data can still insert or retract a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: int = HOUR,
        cart_path: str = "/cart",
        checkout_path: str = "/checkout",
    ):
        super().__init__(spark, folder)
        self._patience = timeout
        self._cart = cart_path
        self._checkout = checkout_path
        visitor_schema = "ip string, user_agent string"
        schema = f"{visitor_schema}, timestamp timestamp, is_checkout boolean"
        self._events = AppendTable(self.store, "events", schema)
        schema = f"{visitor_schema}, added_at timestamp"
        self._carts = KeyedTable(
            self.store, "carts", schema, key=["added_at", *VISITOR_KEY]
        )
        self._clock = ArrivalClock(self.store)

    def changes(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "raw_log")

    def apply(self, changes: DataFrame) -> None:
        timeout = self._patience
        previous_time = self._clock.reading()
        current_time = self._clock.advance(changes)
        with cached(self._events_in(changes)) as new_events:
            self._events.append(new_events)
            # Evaluate additions that a new event follows within the timeout, or that just timed out.
            elapsed_ranges = (
                () if previous_time is None else ((previous_time, current_time),)
            )
            time_ranges = TimeRanges(
                TimeRanges.of(new_events, *_TIME_RANGE_COLUMNS).ranges + elapsed_ranges
            )
            events_by_second = (
                self._events.read()
                .filter(
                    time_ranges.touch(
                        *_TIME_RANGE_COLUMNS, before=timeout, after=timeout
                    )
                )
                .unionByName(new_events)
                .groupBy(*VISITOR_KEY, "timestamp")
                .agg(F.bool_or("is_checkout").alias("checked_out"))
            )
            expired_events = (
                with_sliding_aggregates(
                    events_by_second,
                    VISITOR_KEY,
                    1,
                    timeout,
                    {"followers": F.count("*")},
                )
                .filter(time_ranges.touch(*_TIME_RANGE_COLUMNS, before=timeout))
                .filter(F.unix_seconds("timestamp") + timeout <= F.lit(current_time))
                .withColumnRenamed("timestamp", "added_at")
            )
            self._carts.upsert(
                expired_events, delete_if=F.expr("checked_out OR followers > 0")
            )

    def read(self) -> DataFrame:
        return self._carts.read()

    def _events_in(self, lines: DataFrame) -> DataFrame:
        line, path = F.col("raw_log"), url_path()
        maybe_cart, maybe_checkout = (
            may_match_request(line, "POST", url) for url in (self._cart, self._checkout)
        )
        return (
            parse_with_timestamp(lines.filter(maybe_cart | maybe_checkout))
            .filter((F.col("method") == "POST") & is_success())
            .filter(path.isin(self._cart, self._checkout))
            .select(
                *VISITOR_KEY, "timestamp", (path == self._checkout).alias("is_checkout")
            )
            .distinct()
        )
