"""Persisted history of when each path was live, moved or missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import MOVED_PERMANENTLY, is_delivered, is_not_found
from footfall.functions.times import DAY, time_bucket_index
from footfall.functions.urls import url_path
from footfall.operators.ordered import with_neighbours
from footfall.operators.skew import join_lookup
from footfall.storage.store import AppendTable, KeyedTable, Store
from footfall.storage.workspace import IntermediateTables

_KEY_COLUMNS = ["path", "valid_from"]


class PathStatusHistory:
    """SCD Type 2 history of each path's `state`, derived from GET requests and stored in `folder`.

    Each row is a maximal period with one state. It runs from `valid_from` to `valid_to`, the start
    of the next period, and `last_seen` is its latest observation. Conflicts within one second
    resolve to `live` first, then `missing`.

    A batch recomputes only the periods affected by its requests. Per-second observations are also
    stored, but are read only for paths with late data, which can split or merge past periods.
    The caller numbers batches from 0. Replaying a batch is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        schema = "path string, timestamp timestamp, state string, load bigint"
        self._seconds = AppendTable(self.store, "seconds", schema)
        schema = (
            "path string, valid_from timestamp, valid_to timestamp, state string, "
            "last_seen timestamp"
        )
        self._periods = KeyedTable(self.store, "periods", schema, key=_KEY_COLUMNS)

    def merge(self, requests: DataFrame, batch: int) -> None:
        with IntermediateTables() as intermediates:
            self.store.run_batch(
                batch, lambda: self._take_in(requests, batch, intermediates)
            )

    def read(self) -> DataFrame:
        return self._periods.read()

    def _take_in(
        self, requests: DataFrame, batch: int, intermediates: IntermediateTables
    ) -> None:
        batch_id = F.lit(batch).cast("bigint")
        observations = _deduplicate_per_second(
            _extract_observations(requests)
        ).withColumn("load", batch_id)
        # Observations from earlier batches may have been compacted into the same folder.
        written = self._seconds.append(observations, balanced=True)
        new_observations = written.filter(F.col("load") == batch_id).drop("load")
        if not self.store.finished_batches():
            self._periods.upsert(
                _build_validity_periods(_repartition_by_path_and_day(new_observations))
            )
            return

        affected_paths = new_observations.groupBy("path").agg(
            F.min("timestamp").alias("first_new")
        )
        existing_periods = join_lookup(self.read(), affected_paths, ["path"])
        affected_periods = intermediates.store(
            existing_periods.filter("valid_to IS NULL OR valid_to >= first_new"), "open"
        )
        boundary_timestamps = F.explode(F.array("valid_from", "last_seen")).alias(
            "timestamp"
        )
        boundaries = affected_periods.select("path", boundary_timestamps, "state")
        late_paths = affected_periods.filter("last_seen >= first_new").groupBy(
            "path", "first_new"
        )
        reprocess_from = late_paths.agg(F.min("valid_from").alias("since"))
        stored_observations = join_lookup(
            self._seconds.read(), reprocess_from, ["path"]
        ).filter("timestamp >= since")

        combined = _repartition_by_path_and_day(
            new_observations.unionByName(boundaries).unionByName(
                _select_seconds_to_reprocess(stored_observations)
            )
        )
        periods = _build_validity_periods(_deduplicate_per_second(combined)).join(
            affected_periods.select(*_KEY_COLUMNS), _KEY_COLUMNS, "full"
        )
        self._periods.upsert(periods, delete_if=F.col("state").isNull())


def _extract_observations(requests: DataFrame) -> DataFrame:
    state = (
        F.when(is_delivered(), "live")
        .when(is_not_found(), "missing")
        .when(F.col("status") == MOVED_PERMANENTLY, "moved")
    )
    get_requests = requests.filter((F.col("method") == "GET") & (url_path() != ""))
    return get_requests.select(
        url_path().alias("path"), "timestamp", state.alias("state")
    ).dropna()


def _deduplicate_per_second(observations: DataFrame) -> DataFrame:
    # State precedence matches alphabetical order.
    group_columns = observations.drop("state").columns
    return observations.groupBy(*group_columns).agg(F.min("state").alias("state"))


def _select_seconds_to_reprocess(stored_observations: DataFrame) -> DataFrame:
    """Return the stored observations from `first_new` onward, plus the last one before it.

    Earlier observations all fall in one period and resolve to its state, so only the last of them
    can become the end of a period.
    """
    reprocess_timestamp = F.when(
        F.expr("timestamp >= first_new"), F.col("timestamp")
    ).alias("unsettled")
    return (
        stored_observations.groupBy("path", reprocess_timestamp)
        .agg(F.max("timestamp").alias("timestamp"), F.min("state").alias("state"))
        .drop("unsettled")
    )


def _repartition_by_path_and_day(observations: DataFrame) -> DataFrame:
    """Repartition by path and `day` so that deduplication and ordering share one shuffle."""
    day = time_bucket_index("timestamp", DAY).alias("day")
    return observations.select("path", day, "timestamp", "state").repartition(
        "path", "day"
    )


def _build_validity_periods(observations: DataFrame) -> DataFrame:
    """Build periods by pairing each state change with the next change or the final observation."""

    def add_lag_lead(
        df: DataFrame, condition: Column, **neighbours: tuple[str, int]
    ) -> DataFrame:
        return with_neighbours(
            df, ["path"], "day", ["timestamp"], neighbours, condition
        )

    starts_period = F.expr("state IS DISTINCT FROM old_state")
    offsets = {
        "old_state": ("state", -1),
        "before": ("timestamp", -1),
        "after": ("timestamp", 1),
    }
    boundaries = (
        add_lag_lead(observations, starts_period | F.isnull("after"), **offsets)
        .withColumn("opens", starts_period)
        .withColumn("turn", F.struct("opens", "timestamp", "before"))
    )
    return add_lag_lead(boundaries, F.col("opens"), next=("turn", 1)).selectExpr(
        "path",
        "timestamp AS valid_from",
        "if(next.opens, next.timestamp, NULL) AS valid_to",
        "state",
        "coalesce(if(next.opens, next.before, next.timestamp), timestamp) AS last_seen",
    )
