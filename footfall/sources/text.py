"""Read and write logs as UTF-8 text files, one request per line."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage.files import Location

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
MAX_ORDERED_FILES = 100_000

# Matches the output of Spark's text writer: part files, the success marker, their checksums, and
# the temporary directory left by an interrupted write.
_OUTPUT_NAME_PATTERN = re.compile(
    r"\.?(part-[\w.-]+\.txt(\.\w+)?|_SUCCESS)(\.crc)?|_temporary/"
)


def read_logs(
    spark: SparkSession, path: str, file_name: str | None = None
) -> DataFrame:
    """Read the lines of a file, directory or glob pattern into a `raw_log` column.

    Files are decompressed based on their extension, and names that start with `_` or `.` are
    skipped. Lines end at LF, CRLF or CR, and a byte-order mark is dropped. Invalid UTF-8 bytes
    become U+FFFD. If `file_name` is given, a column of that name holds the source file name.
    """
    source_cols = [F.col("_metadata.file_name").alias(file_name)] if file_name else []
    return spark.read.text(path).select(
        *source_cols, F.make_valid_utf8("value").alias("raw_log")
    )


def filter_single_line_rows(lines: DataFrame) -> DataFrame:
    """Keep rows whose `raw_log` has no line breaks. The others are never valid log lines."""
    line = F.col("raw_log")
    return lines.filter(~line.contains("\n") & ~line.contains("\r"))


def write_logs(
    lines: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str = "none",
    split_by: Sequence[str] = (),
) -> None:
    """Write `raw_log` to a directory, one file per partition, named in partition order.

    Output is partitioned by the `split_by` columns, and missing parent directories are created.
    `mode` is a Spark save mode; `overwrite` replaces previous output, but raises `FileExistsError`
    if the path contains anything else.
    """
    if mode.lower() == "overwrite" and not _contains_only_log_output(
        lines.sparkSession, path, split_by
    ):
        raise FileExistsError(f"{path} holds something other than earlier output")
    writer = lines.select(*split_by, "raw_log").write.mode(mode).partitionBy(*split_by)
    writer.options(maxRecordsPerFile=0, partitionOverwriteMode="static").text(
        path, compression
    )


def _contains_only_log_output(
    spark: SparkSession, path: str, split_by: Sequence[str]
) -> bool:
    """Return whether `path` is missing, empty or contains only `write_logs` output."""

    def is_log_output(name: str) -> bool:
        if split_by and name.startswith(f"{split_by[0]}="):
            return _contains_only_log_output(spark, f"{path}/{name}", split_by[1:])
        return bool(_OUTPUT_NAME_PATTERN.fullmatch(name))

    target = Location(spark, path)
    return not target.is_file() and all(map(is_log_output, target.entries()))
