"""Standard log reports, updated incrementally as log files arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.functions.statuses import is_error, is_not_found
from footfall.operators.parsing import REQUEST_SCHEMA, parse_logs
from footfall.operators.ranking import top, top_per_group
from footfall.plans.summary.analysis import union_reports
from footfall.plans.summary.reports import TOP_STATUSES, TOP_URLS
from footfall.storage.store import KeyedTable, SnapshotTable
from footfall.streaming.job import StreamJob, aggregate_with_new_flag

# Covers every three-digit status code, so the status counts are never truncated.
_MAX_TOP_CANDIDATES = 1000


class RunningReport(StreamJob):
    """Maintain the main `analyze_log` reports as cumulative (`report`, `key`, `value`) rows.

    The state holds a count per host, status and URL, so it grows with their cardinality. The output
    table stores only the top keys per `tally`. Counts never decrease, so a key can enter the top
    ranks only in a batch that updates it, and no batch has to scan the full state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "tally string, rank int, key string, count bigint"
        self._leaders = KeyedTable(self.store, "leaders", schema, key=["tally", "rank"])

    def changes(self, lines: DataFrame) -> DataFrame:
        url = F.col("url")
        keys = {
            "host": F.col("ip"),
            "status": F.col("status").cast("string"),
            "url": F.when(url != "", url),
            "not_found": F.when(is_not_found(), url),
        }
        structs = (
            F.struct(F.lit(name).alias("tally"), keys[name].alias("key"))
            for name in keys
        )
        exploded = (
            parse_logs(lines)
            .select(F.inline(F.array(*structs)))
            .filter("key IS NOT NULL")
        )
        return aggregate_with_new_flag(
            exploded, ["tally", "key"], F.count("*").alias("count")
        )

    def apply(self, changes: DataFrame) -> None:
        # Updated counts replace stored ones. Hosts collapse into one row, incremented per new host.
        updates = changes.selectExpr(
            "tally",
            "if(tally = 'host', '', key) AS key",
            "if(tally = 'host', 0, count) AS count",
            "int(tally = 'host' AND is_new) AS added",
        )
        candidates = (
            updates.unionByName(self._leaders.read(), allowMissingColumns=True)
            .groupBy("tally", "key")
            .agg((F.max("count") + sum_or_zero("added")).alias("count"))
        )
        order = [F.desc("count"), "key"]
        self._leaders.upsert(
            top_per_group(candidates, ["tally"], order, _MAX_TOP_CANDIDATES)
        )

    def read(self) -> DataFrame:
        rankings = self._leaders.read()

        def get_top_counts(tally: str, k: int = _MAX_TOP_CANDIDATES) -> DataFrame:
            in_top_k = (F.col("tally") == tally) & (F.col("rank") <= k)
            return rankings.filter(in_top_k).select("key", "count")

        statuses = get_top_counts("status").select(
            F.col("key").try_cast("int").alias("status"), "count"
        )
        total = sum_or_zero("count").alias("total")
        return union_reports(
            {
                "total_requests": statuses.agg(total),
                "unique_hosts": get_top_counts("host").agg(total),
                "status_counts": statuses,
                "top_statuses": top(
                    statuses, [F.desc("count"), "status"], TOP_STATUSES
                ),
                "top_urls": get_top_counts("url", TOP_URLS),
                "error_count": statuses.filter(is_error()).agg(total),
                "top_not_found": get_top_counts("not_found", TOP_URLS),
            }
        )


class RunningAggregate(StreamJob):
    """Maintain a custom cumulative report, such as `reports.requests_by_hour`.

    `report` must aggregate requests without ranking or distinct counts. Each batch rewrites the
    full result, which suits low-cardinality groupings. Per-host or per-URL reports are unbounded.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, report: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, folder)
        self._report = report
        schema = report(spark.createDataFrame([], REQUEST_SCHEMA)).schema
        self._table = SnapshotTable(self.store, "report", schema.toNullable().toDDL())

    def changes(self, lines: DataFrame) -> DataFrame:
        return self._report(parse_logs(lines))

    def apply(self, changes: DataFrame) -> None:
        self._table.replace(changes)

    def read(self) -> DataFrame:
        return self._table.read()
