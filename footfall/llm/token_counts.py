"""Per-document token counts for flat token files without an index.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
read in independent blocks, and separators are found with a vectorized comparison. A prefix scan
over per-block summaries then gives each block the number of preceding documents and the start
offset of its first document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.storage.workspace import IntermediateTables, materialize

_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = (
    "file string, offset bigint, documents bigint, last_end bigint, ends array<bigint>"
)


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    token_dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in `path`, which may be a file, directory or glob pattern.

    The columns are `file`, the zero-based `position` in that file, the `start` offset in tokens,
    and `n_tokens` excluding the separator. `token_dtype` is a NumPy dtype such as `<u4`. Executors
    read the files with pyarrow, which must support their URI scheme.

    Consecutive separators delimit an empty document. Tokens after a file's last separator also form
    a document. Documents may span any number of blocks but never span files, and duplicates are
    preserved. Empty files and directories produce no rows. Trailing bytes that do not form a
    complete token are ignored.
    """
    width = np.dtype(token_dtype).itemsize
    # The binaryFile source only lists the files unless the `content` column is selected.
    files = spark.read.format("binaryFile").load(path)
    files = files.selectExpr("path AS file", f"length div {width} AS tokens").filter(
        "tokens > 0"
    )
    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(block_tokens)
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, offset in zip(*batch.to_pydict().values()):
                file_system, file_path = resolve_file_system(file)
                with file_system.open_input_file(file_path) as source:
                    block = source.read_at(
                        min(block_tokens, size - offset) * width, offset * width
                    )
                tokens = np.frombuffer(block, token_dtype)
                ends = offset + np.flatnonzero(tokens == separator_id)
                if offset + len(tokens) == size and tokens[-1] != separator_id:
                    ends = np.append(ends, size)
                if len(ends):
                    summary = {
                        "documents": [len(ends)],
                        "last_end": ends[-1:],
                        "ends": [ends],
                    }
                    yield pa.record_batch(
                        {"file": [file], "offset": [offset], **summary}
                    )

    with IntermediateTables() as tables:
        blocks = files.withColumn("offset", F.explode(offsets))
        blocks, num_blocks = tables.store_and_measure(blocks, "blocks", F.count("*"))
        tasks = max(
            num_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        scanned = blocks.repartition(tasks, "file", "offset").mapInArrow(
            scan_blocks, _SCAN_SCHEMA
        )
        return _assemble_documents(materialize(scanned, "separators"))


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow file system and path for a Spark file URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _assemble_documents(blocks: DataFrame) -> DataFrame:
    """Expand each block's `ends` into documents. The window reads only two values per block."""
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file",
        "offset",
        F.coalesce(F.sum("documents").over(preceding), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding), F.lit(-1)).alias("end_before"),
    )
    joined = blocks.join(offsets, ["file", "offset"])
    documents = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("documents_before") + index).alias("position"),
            (F.coalesce(F.get("ends", index - 1), F.col("end_before")) + 1).alias(
                "start"
            ),
            end.alias("end"),
        ),
    )
    exploded = joined.select("file", F.inline(documents))
    return exploded.selectExpr("file", "position", "start", "end - start AS n_tokens")
