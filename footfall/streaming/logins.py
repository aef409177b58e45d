"""Alerts for successful logins that follow repeated failures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.log_line import may_match_request
from footfall.functions.times import HOUR, MINUTE, add_seconds, time_bucket_index
from footfall.operators.parsing import parse_logs
from footfall.operators.sessions import sessionize
from footfall.plans.security.logins import LOGIN_PATH, login_attempts
from footfall.storage.store import AppendTable, KeyedTable
from footfall.storage.workspace import cached
from footfall.streaming.job import StreamJob
from footfall.streaming.periods import TimeRanges

_TIME_RANGE_COLUMNS = ("timestamp", "timestamp")


class LoginAlerts(StreamJob):
    """Flags successful logins by hosts with at least `min_failures` in the last `lookback` seconds.

    All attempts are stored, and each batch re-evaluates the successes near its own attempts. A
    late-arriving failure therefore still raises the alert, and a redelivered one counts once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback: int = 10 * MINUTE,
        min_failures: int = 5,
    ):
        super().__init__(spark, folder)
        self._lookback = lookback
        self._min_failures = min_failures
        self._attempts = AppendTable(
            self.store,
            "attempts",
            "ip string, timestamp timestamp, line_id bigint, failed boolean",
        )
        schema = "ip string, login_at timestamp, failures bigint"
        self._alerts = KeyedTable(self.store, "alerts", schema, key=["ip", "login_at"])

    def changes(self, lines: DataFrame) -> DataFrame:
        candidates = lines.filter(
            may_match_request(F.col("raw_log"), "POST", LOGIN_PATH)
        )
        attempts = login_attempts(parse_logs(candidates, keep=["line_id"]))
        return attempts.select("ip", "timestamp", "line_id", "failed")

    def apply(self, changes: DataFrame) -> None:
        lookback = self._lookback
        with cached(changes):
            self._attempts.append(changes)
            time_ranges = TimeRanges.of(changes, *_TIME_RANGE_COLUMNS)
            # The batch can affect successes up to `lookback` later; each needs its full lookback window.
            attempts = (
                self._attempts.read()
                .filter(
                    time_ranges.touch(
                        *_TIME_RANGE_COLUMNS, before=lookback, after=lookback
                    )
                )
                .filter(
                    F.col("failed")
                    | time_ranges.touch(*_TIME_RANGE_COLUMNS, after=lookback)
                )
                .unionByName(changes)
            )
            logins = count_failures_before_logins(attempts, lookback)
            self._alerts.upsert(logins.filter(F.col("failures") >= self._min_failures))

    def read(self) -> DataFrame:
        return self._alerts.read()


def count_failures_before_logins(attempts: DataFrame, lookback: int) -> DataFrame:
    """Count recent distinct `failures` for each host and second (`login_at`) with a successful login.

    This avoids joining successes to failures. Each failure increments its host's count when it
    occurs and decrements it after `lookback` seconds, and each success reads the running sum. The
    sum is partitioned by hour, so both deltas are replicated to every hour in which they apply.
    """
    failure_intervals = sessionize(
        attempts.filter("failed"), ["ip", "line_id"], lookback
    ).withColumn("expired", add_seconds("session_end", lookback + 1))
    hours = F.sequence(
        time_bucket_index("session_start", HOUR), time_bucket_index("expired", HOUR)
    )
    deltas = failure_intervals.withColumn("hour", F.explode(hours)).selectExpr(
        "ip", "hour", "stack(2, session_start, 1, expired, -1) AS (timestamp, step)"
    )
    successes = attempts.filter("NOT failed").select(
        "ip",
        time_bucket_index("timestamp", HOUR).alias("hour"),
        "timestamp",
        F.lit(0).alias("step"),
    )
    running_sum = F.sum("change").over(
        Window.partitionBy("ip", "hour").orderBy("timestamp")
    )
    return (
        deltas.unionByName(successes)
        .groupBy("ip", "hour", "timestamp")
        .agg(
            F.sum("step").alias("change"),
            F.bool_or(F.col("step") == 0).alias("succeeded"),
        )
        .withColumn("failures", running_sum)
        .filter("succeeded")
        .selectExpr("ip", "timestamp AS login_at", "failures")
    )
