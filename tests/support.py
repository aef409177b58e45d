"""Helpers for building small test inputs and comparing results."""

import gzip
import json
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from math import isclose
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.definitions import load_sql_definition
from footfall.operators.parsing import REQUEST_SCHEMA
from footfall.sources.tables import SCHEMAS
from footfall.storage.files import Location

# A Monday.
START = datetime(2026, 3, 2, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after START, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_request(
    second: int | None = 0, url: str = "/", status: int = 200, **fields
) -> dict:
    """Build a request at offset `second` from START. Pass None for an unparseable timestamp."""
    timestamp = timestamp_at(second)
    timestamp_str = (
        timestamp.strftime("%d/%b/%Y:%H:%M:%S +0000")
        if timestamp
        else "31/Feb/2026:00:00:00 +0000"
    )
    return {
        "ip": "192.0.2.1",
        "timestamp_str": timestamp_str,
        "method": "GET",
        "url": url,
        "protocol": "HTTP/1.1",
        "referrer": "-",
        "user_agent": "agent",
        "status": status,
        "size": 10,
        "timestamp": timestamp,
    } | fields


def format_log_line(fields: dict) -> str:
    template = (
        '{ip} - - [{timestamp_str}] "{method} {url} {protocol}" {status:03d} {size} '
        '"{referrer}" "{user_agent}"'
    )
    return template.format(**fields)


def line(second: int | None = 0, url: str = "/", status: int = 200, **fields) -> str:
    return format_log_line(make_request(second, url, status, **fields))


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_requests_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, REQUEST_SCHEMA, (tuple(row.values()) for row in rows))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the input table `name`."""
    return make_df(spark, SCHEMAS[name], rows)


def make_raw_log_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "raw_log string", ((text,) for text in lines))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each of `values` and return the results in input order."""
    input_df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    # The shuffle prevents constant folding, so the test exercises Spark's generated code.
    result_df = input_df.repartition(1).select("place", column_fn(F.col("value")))
    return [result for _, result in collect_sorted_rows(result_df)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that `collect_sorted_rows` output matches `expected`, within float tolerance."""
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        if got != wanted and not all(map(_is_close, got, wanted)):
            assert got == wanted
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: str
) -> list[tuple]:
    """Assert that a query's columns and rows match its reference SQL, and return the rows."""
    expected = run_sql(load_sql_definition(query_name), data_dir)
    assert df.columns == list(expected.columns)
    rows = collect_sorted_rows(df)
    assert_same_rows(rows, fetch_rows(expected))
    return rows


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement against the input tables in DuckDB."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(statement)


def fetch_rows(relation: duckdb.DuckDBPyRelation) -> list[tuple]:
    return [
        tuple(
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in relation.fetchall()
    ]


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in a folder, in file name order."""
    files = sorted(Path(folder).glob("part-*"))
    return [text.decode() for file in files for text in file.read_bytes().splitlines()]


def read_completed_uploads(data_dir: str) -> list[dict]:
    uploads = pq.read_table(f"{data_dir}/log_files.parquet").to_pylist()
    completed = (upload for upload in uploads if upload["content"] is not None)
    return [
        upload for upload in completed if not upload["file_name"].startswith(("_", "."))
    ]


def decode_log_lines(content: bytes) -> list[str]:
    """Decode a plain-text or gzipped log file into lines."""
    uncompressed = (
        gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
    )
    return [
        text.decode(errors="replace")
        for text in uncompressed.removeprefix(BOM_UTF8).splitlines()
    ]


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Each write generates new file names."""
    return set(Path(folder).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and count the shuffled rows. Adaptive query execution must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows its tasks read from files, using Spark's event log."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    event_log_conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        event_log_conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.io.File(folder).toURI(),
            event_log_conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Simulate a crash in any batch after it writes its files but before it commits."""
    with patch.object(Location, "create_with_text", side_effect=SimulatedCrash):
        yield
