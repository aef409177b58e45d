"""Incremental sessionization of streaming log lines into visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.operators.parsing import parse_with_timestamp
from footfall.plans.visits.sessions import (
    VISIT_KEY,
    VISIT_GAP,
    VISITOR_KEY,
    aggregate_visits,
)
from footfall.storage.store import KeyedTable
from footfall.storage.workspace import cached
from footfall.streaming.job import StreamJob
from footfall.streaming.periods import TimeRanges

# Keying on both start and end means a time filter selects all versions of a row and is pushed down
# to the file scan. Putting the end first lets the scan skip old visits.
_KEY = ["visit_end", *VISIT_KEY]


class Visits(StreamJob):
    """Maintain request and byte totals for every visit, including open visits.

    Spark's session windows emit a visit only once the watermark closes it, and drop late data.
    This job uses the stored visits as its state instead. Each batch is sessionized and merged with
    stored visits close in time, so an arbitrarily late request can extend a visit or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "ip string, user_agent string, visit_start timestamp, visit_end timestamp, "
            "requests bigint, bytes bigint"
        )
        self._table = KeyedTable(self.store, "visits", schema, key=_KEY)

    def changes(self, lines: DataFrame) -> DataFrame:
        return parse_with_timestamp(lines).select(*VISITOR_KEY, "timestamp", "size")

    def apply(self, changes: DataFrame) -> None:
        incoming = aggregate_visits(
            changes, [measures.requests(), measures.bytes_sent()]
        )
        if not self.store.finished_batches():
            self._table.upsert(incoming)
            return
        bounds = ("visit_start", "visit_end")
        with cached(incoming):
            is_near = TimeRanges.of(incoming, *bounds).touch(
                *bounds, before=VISIT_GAP, after=VISIT_GAP
            )
            stored = (
                self.read().filter(is_near).join(incoming, list(VISITOR_KEY), "semi")
            )
            sums = measures.sum_columns("requests", "bytes")
            merged = aggregate_visits(stored.unionByName(incoming), sums, *bounds)
            # Extending a stored visit changes its key, so delete the row with the old key.
            updates = merged.join(stored.select(*_KEY), _KEY, "full")
            self._table.upsert(updates, delete_if=F.col("requests").isNull())

    def read(self) -> DataFrame:
        return self._table.read()
