"""Streaming file sources, and helpers that replay a stored log through them.

Spark ingests each file once and ignores later appends, so move files into the input directory only
after they are fully written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.deliveries import split_by_arrival
from footfall.sources.tables import SCHEMAS
from footfall.sources.text import filter_single_line_rows, write_logs
from footfall.storage.workspace import scratch_folder
from footfall.streaming.job import StreamJob

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 << 30


def arriving_text(
    spark: SparkSession, inbox: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the text log files in `inbox`, with one line per row in `raw_log`."""
    lines = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(inbox)
    return lines.select(F.make_valid_utf8("value").alias("raw_log"))


def arriving_lines(
    spark: SparkSession, inbox: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files a collector writes to `inbox`, using the `access_log` schema."""
    reader = spark.readStream.schema(SCHEMAS["access_log"])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(inbox)


def replay(
    job: StreamJob, lines: DataFrame, parts: int = 2, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay stored log lines through a new job and return its result.

    The lines are split into `parts` arrival-time ranges, and the job is restarted for each.
    """
    with scratch_folder(lines.sparkSession, "inbox") as inbox:
        stream = arriving_lines(lines.sparkSession, inbox, batch_bytes)
        for chunk in split_by_arrival(lines, "received_at", parts):
            chunk.write.mode("append").parquet(inbox)
            job.catch_up(stream)
    return job.read()


def replay_as_text(job: StreamJob, lines: DataFrame, parts: int = 2) -> DataFrame:
    """Like `replay`, but use plain text files, for jobs that need only the raw log text."""
    with scratch_folder(lines.sparkSession, "inbox") as inbox:
        stream = arriving_text(lines.sparkSession, inbox)
        for chunk in split_by_arrival(lines, "received_at", parts):
            write_logs(filter_single_line_rows(chunk), inbox, mode="append")
            job.catch_up(stream)
    return job.read()
