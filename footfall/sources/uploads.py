"""Read uploaded log files from a table that stores each file's bytes in one row."""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.text import read_logs

_GZIP_SIGNATURE = b"\x1f\x8b"
# Approximate number of characters per chunk returned to Spark. Chunks end on line boundaries.
_CHUNK_SIZE = 1 << 20


def is_temporary_copy() -> Column:
    return F.col("file_name").rlike(r"\A[_.]")


def filter_completed_uploads(uploads: DataFrame) -> DataFrame:
    """Filter out failed uploads and temporary copies (names starting with `_` or `.`)."""
    return uploads.filter(F.col("content").isNotNull() & ~is_temporary_copy())


def unpack_uploads(
    uploads: DataFrame, keep: Sequence[str] = ("upload_id",), fault: str | None = None
) -> DataFrame:
    """Explode completed uploads into one row per line, with the `keep` columns and `raw_log`.

    Lines are split as in `read_logs`. Each file is decompressed in chunks by the task that reads
    its row, so this scales to both large files and many small files.

    A corrupt gzip stream fails the job, unless `fault` names an error column to add. In that case
    the readable lines are followed by a row with a null `raw_log` and the error in that column.
    """

    def read_chunks(content: bytes) -> Iterator[tuple[str | None, str | None]]:
        file = io.BytesIO(content)
        if content.startswith(_GZIP_SIGNATURE):
            file = gzip.open(file)
        try:
            with io.TextIOWrapper(file, "utf-8-sig", errors="replace") as reader:
                while chunk := "".join(reader.readlines(_CHUNK_SIZE)):
                    yield chunk.removesuffix("\n"), None
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not fault:
                raise
            yield None, f"damaged gzip: {error}"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(batch["content"]):
                upload_cols = batch.select(keep).slice(row_index, 1).columns
                for chunk_and_error in read_chunks(content.as_py()):
                    chunk_cols = [
                        pa.array([value], pa.string()) for value in chunk_and_error
                    ]
                    yield pa.record_batch(
                        upload_cols + chunk_cols, [*keep, "piece", "error"]
                    )

    completed = filter_completed_uploads(uploads)
    schema = (
        completed.select(*keep).schema.add("piece", "string").add("error", "string")
    )
    chunks = completed.select(*keep, "content").mapInArrow(decode_batches, schema)
    error_cols = [F.col("error").alias(fault)] if fault else []
    return chunks.select(
        *keep, F.explode_outer(F.split("piece", "\n")).alias("raw_log"), *error_cols
    )


def read_uploads_as_files(uploads: DataFrame, staging_dir: str) -> DataFrame:
    """Write completed uploads to `staging_dir` and read them back as `upload_id` and `raw_log`."""
    write_upload_files(filter_completed_uploads(uploads), staging_dir)
    lines = read_logs(uploads.sparkSession, staging_dir, file_name="name")
    upload_id = F.substring_index("name", ".", 1).cast("bigint")
    return lines.select(upload_id.alias("upload_id"), "raw_log")


def write_upload_files(uploads: DataFrame, output_dir: str) -> None:
    """Write each upload from the executors to `output_dir`, which must exist and have a URI scheme.

    Files are named by `upload_id`, because uploaded file names are neither unique nor trusted. The
    `.gz` extension is added if the content starts with the gzip magic bytes.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if output_dir.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            root = output_dir.removeprefix("file:")
        else:
            filesystem, root = fs.FileSystem.from_uri(
                output_dir.replace("s3a://", "s3://", 1)
            )
        # Readers skip names starting with `_`, so a failed or rerun task exposes no partial file.
        temp_path = f"{root}/_draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["name"])

    is_gzip = F.substring("content", 1, len(_GZIP_SIGNATURE)) == F.lit(_GZIP_SIGNATURE)
    name = F.concat(
        F.col("upload_id").cast("string"), F.when(is_gzip, ".log.gz").otherwise(".log")
    )
    written = uploads.select(name.alias("name"), "content").mapInArrow(
        write_batches, "name string"
    )
    written.write.format("noop").mode("append").save()
