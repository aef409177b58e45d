"""Incremental, deduplicated loading of log lines into a request table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.times import utc_day
from footfall.operators.parsing import (
    REQUEST_COLUMNS,
    REQUEST_SCHEMA,
    parse_every_line,
    rejection_reason,
)
from footfall.operators.ranges import build_range_filter
from footfall.operators.ranking import first_per_group
from footfall.storage.store import AppendTable, Store


class RequestTables:
    """A request table partitioned by UTC day, and a quarantine table for invalid lines.

    They are the `kind=requests` and `kind=quarantine` partitions of each batch, so one pass writes
    both. `delivery_schema` defines the delivery metadata columns that both tables store, and
    `identity` lists those that form the deduplication key, starting with `line_id`.
    """

    def __init__(self, store: Store, delivery_schema: str, identity: list[str]):
        self._store, self._identity = store, identity
        self._delivery = StructType.fromDDL(delivery_schema).names
        quarantine_schema = "server string, raw_log string, reason string"
        schema = f"{delivery_schema}, kind string, day date, {REQUEST_SCHEMA}, {quarantine_schema}"
        self._lines = AppendTable(
            store, "lines", schema, ["kind", "day"], index=identity
        )

    def append_unseen(self, lines: DataFrame, order: list[str]) -> None:
        """Append new lines in the current batch, keeping the first row per key by `order`."""
        new_lines = first_per_group(lines, self._identity, order)
        if self._store.finished_batches():
            # IDs tend to increase over time, so the range filter prunes most of the index.
            existing_keys = self._lines.read_index().filter(
                build_range_filter(lines, "line_id")
            )
            new_lines = new_lines.join(existing_keys, self._identity, "anti")
        is_rejected = ~F.col("valid")
        derived_columns = {
            "kind": F.when(is_rejected, "quarantine").otherwise("requests"),
            "day": utc_day("timestamp"),
            "raw_log": F.when(is_rejected, F.col("raw_log")),
            "reason": F.when(is_rejected, rejection_reason()),
        }
        self._lines.append(
            parse_every_line(new_lines, keep=new_lines.columns).withColumns(
                derived_columns
            )
        )

    def requests(self) -> DataFrame:
        valid = self._lines.read().filter("kind = 'requests'")
        return valid.select(*self._delivery, "day", *REQUEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        rejected = self._lines.read().filter("kind = 'quarantine'")
        return rejected.select(*self._delivery, "server", "raw_log", "reason")


class IncrementalLoader:
    """Incrementally loads a growing table of delivered lines into the tables in `folder`.

    Only the first delivery of each `line_id` is kept. Requests are partitioned by event date,
    however late they arrive, and appending them does not rewrite existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        delivery_schema = "line_id bigint, received_at timestamp"
        self._tables = RequestTables(self.store, delivery_schema, identity=["line_id"])

    def loaded_until(self) -> datetime | None:
        """Return the `received_at` high-water mark, or None before the first load."""
        watermark = self.store.last_notes().get("loaded_until")
        return datetime.fromisoformat(watermark) if watermark else None

    def load(self, lines: DataFrame, until: datetime) -> None:
        """Load the lines received since the last run, up to and including `until`."""
        until = until.astimezone(UTC)
        watermark = self.loaded_until()
        if watermark and until <= watermark:
            return
        new_lines = lines.filter(F.col("received_at") <= until)
        if watermark:
            new_lines = new_lines.filter(F.col("received_at") > watermark)
        self.store.run_batch(
            self.store.finished_batches(),
            lambda: self._tables.append_unseen(new_lines, order=["received_at"]),
            loaded_until=until.isoformat(),
        )

    def requests(self) -> DataFrame:
        return self._tables.requests()

    def quarantine(self) -> DataFrame:
        return self._tables.quarantine()
