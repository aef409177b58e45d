"""Arrival time tracking for jobs that use timeouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.storage.store import SnapshotTable, Store


class ArrivalClock:
    """Tracks the maximum `received_at` that a job has seen, in whole epoch seconds.

    Unlike a watermark, it drops no rows and is unaffected by clock skew on the web servers.
    """

    def __init__(self, store: Store):
        self._table = SnapshotTable(store, "clock", "second bigint")

    def reading(self) -> int | None:
        """Return the time as of the last committed batch, or None if no lines have arrived."""
        row = self._table.read().first()
        return row and row.second

    def advance(self, lines: DataFrame) -> int | None:
        """Advance the clock with the lines of the current batch and return the new time."""
        arrival_times = lines.select(F.unix_seconds("received_at").alias("second"))
        latest_df = (
            self._table.read()
            .unionByName(arrival_times)
            .agg(F.max("second").alias("second"))
        )
        return self._table.replace(latest_df).first().second
